"""The command line writes each job's table (and CSV) and a rerun replaces it."""

import os
import tempfile

from samples import sf_dir
from trasloco import run


def test_side_tables_are_written_and_replaced(spark):
    out, d = tempfile.mkdtemp(prefix="run-", dir=spark._scratch), sf_dir("sf0.001")
    counts = []
    for _ in range(2):
        run.run(spark, d, out, ["answer_export", "referential_check", "source_ingest"])
        rows = lambda *path: spark.read.parquet(os.path.join(out, *path)).count()
        counts.append([rows("answer_export"), *(rows("answer_export_tables", kind) for kind in run.questionnaires.ANSWER_KINDS.values()),
                       rows("referential_check_tables", "ep_path.IdCommunity"), rows("source_ingest_tables", "persona")])
    assert counts[0] == counts[1]
    assert counts[0][0] == sum(counts[0][1:6])
    assert counts[0][7] == run.users.Source(spark, d).persona.count()
