"""Streams and the incremental state table: rows arrive over several files
and restarts, in any order and with late rows; the final tables must equal a
single batch computation.  Rows are made up for the tests."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from trasloco.sources.schemas import SCHEMAS
from trasloco.streaming import jobs

T0 = dt.datetime(2019, 5, 1, 8, 0, 0)


def _tracks(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for pk in range(1, n + 1):
        track = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # track 1 is hot
        when = T0 + dt.timedelta(minutes=rnd.randint(0, 5000))
        if rnd.random() < 0.1:
            when -= dt.timedelta(days=rnd.randint(1, 400))  # late row with an old date
        status = rnd.choice(["completed", " INCOMPLETE", "passed ", None])
        rows.append((pk, track, when, "GUID", "7", "SCO_1", "sco", status, None))
    return rows


def _stats(n=500, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        when = T0 + dt.timedelta(hours=rnd.randint(0, 300))
        rows.append((i, rnd.randint(1, 15), rnd.choice([1, 1, 2]), 1, None, rnd.choice([None, 5]),
                     rnd.choice([100, 100, 40]), when, 1, None))
    return rows


def _write_parts(spark, rows, schema, folder, parts):
    random.Random(11).shuffle(rows)
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def test_scorm_status_survives_restart_and_late_rows(spark):
    work = tempfile.mkdtemp(prefix="status-", dir=spark._scratch)
    src = os.path.join(work, "src")
    table = os.path.join(src, "scorm_track.parquet")
    rows = _tracks()
    first, second = rows[:250], rows[250:]
    _write_parts(spark, list(first), SCHEMAS["scorm_track"], table, 3)
    assert jobs.scorm_status_stream(spark, src, work, max_files=1).agg(F.sum("rows")).first()[0] == len(first)
    _write_parts(spark, list(second), SCHEMAS["scorm_track"], table, 2)  # arrives after a restart
    got = jobs.scorm_status_stream(spark, src, work, max_files=1)
    # five micro-batches and the empty one
    assert sorted(n for n in os.listdir(os.path.join(work, "table")) if n.startswith("batch_id")) == [f"batch_id={i}" for i in range(-1, 5)]
    every = spark.createDataFrame(rows, SCHEMAS["scorm_track"])
    want = every.groupBy("ICN_COCD_PK").agg(
        F.max(F.struct("INSERT_DATE", "PK", F.lower(F.trim("CMI_LESSON_STATUS")).alias("s"))).alias("b"),
        F.count(F.lit(1)).alias("rows"), F.min("INSERT_DATE").alias("first_seen"),
        F.max("INSERT_DATE").alias("last_seen")).select(
        "ICN_COCD_PK", F.col("b.s").alias("status"), "rows", "first_seen", "last_seen")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_completions_stream_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="daily-", dir=spark._scratch)
    src = os.path.join(work, "src")
    rows = _stats()
    _write_parts(spark, list(rows), SCHEMAS["ep_stat"], os.path.join(src, "ep_stat.parquet"), 4)
    got = jobs.daily_completions_stream(spark, src, work, max_files=1)
    done = spark.createDataFrame(rows, SCHEMAS["ep_stat"]).where("Completion = 100")
    want = done.groupBy("IdPath", F.to_date("StartDate").alias("day")).agg(
        F.count(F.lit(1)).alias("completions"), F.countDistinct("IdPerson").alias("people"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_progress_state_any_split_and_replay(spark):
    rows = _stats(700)
    df = spark.createDataFrame(rows, SCHEMAS["ep_stat"])
    one, many = (tempfile.mkdtemp(prefix="state-", dir=spark._scratch) for _ in range(2))
    assert jobs.progress_state_table(spark, one).count() == 0
    jobs.load_progress(df, one, 0)
    whole = jobs.progress_state_table(spark, one)
    parts = df.randomSplit([0.3, 0.3, 0.4], seed=2)
    for i in (2, 0, 1, 1, 2):  # any order, and two batches once more
        jobs.load_progress(parts[i], many, i)
    split = jobs.progress_state_table(spark, many)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    assert split.agg(F.sum("rows_seen")).first()[0] == len(rows)


def test_progress_state_ignores_an_interrupted_batch(spark):
    df = spark.createDataFrame(_stats(300, seed=9), SCHEMAS["ep_stat"])
    parts = df.randomSplit([0.5, 0.5], seed=4)
    path = tempfile.mkdtemp(prefix="state-", dir=spark._scratch)
    jobs.load_progress(parts[0], path, 10)
    # an attempt that stopped while its tasks were writing leaves files that no commit has moved into place
    jobs.progress_summary(parts[1]).write.parquet(os.path.join(path, "batch_id=11", "_temporary", "0"))
    assert jobs.progress_state_table(spark, path).agg(F.sum("rows_seen")).first()[0] == parts[0].count()
    jobs.load_progress(parts[1], path, 11)
    assert jobs.progress_state_table(spark, path).agg(F.sum("rows_seen")).first()[0] == df.count()
