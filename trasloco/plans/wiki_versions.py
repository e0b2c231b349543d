"""What each saved version of a wiki topic changed, so that versions that change nothing aren't migrated."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from trasloco.operators.lineage import stabilise
from trasloco.operators.numbering import row_index
from trasloco.sources.schemas import WIKI_VERSIONS
from trasloco.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def common_lines(before: list[str], after: list[str]) -> int:
    """Length of the longest common subsequence of two lists.

    Bit i of ``open`` is 0 if the best match of the lines read so far grows at
    line i, so one addition handles a line against all others at once."""
    places: dict[str, int] = {}
    for i, line in enumerate(before):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(before)) - 1
    open_ = full
    for line in after:
        met = open_ & places.get(line, 0)
        open_ = (open_ + met | open_ - met) & full
    return len(before) - open_.bit_count()


@F.arrow_udf(IntegerType())
def _common(before: pa.Array, after: pa.Array) -> pa.Array:
    return pa.array([None if a.as_py() is None else common_lines(a.as_py(), b.as_py()) for a, b in zip(before, after, strict=True)], pa.int32())


def build_version_changes(versions: DataFrame) -> DataFrame:
    """One row per live version with the lines it added to and removed from the version before.

    Versions are numbered without their texts, so a topic with very many of them
    isn't gathered anywhere; each text then meets the one before it by id."""
    live = versions.where("NOT WKTH_isDeleted AND NOT WKTP_isDeleted AND NOT WKSZ_isDeleted")
    keys = live.select("WKTH_id", "WKTH_WKTP_id", F.col("WIKI_CMNT_id").alias("IdCommunity"), "WKTH_dataModifica")
    numbered = stabilise(row_index(keys, ["WKTH_WKTP_id"], ["WKTH_dataModifica", "WKTH_id"], "version").drop("WKTH_dataModifica"))
    before = numbered.select("WKTH_WKTP_id", (F.col("version") + 1).alias("version"), F.col("WKTH_id").alias("_before"))
    lines = F.when(F.col("WKTH_contenuto") != "", F.split("WKTH_contenuto", "\n")).otherwise(F.array().cast("array<string>"))
    texts = live.select("WKTH_id", F.coalesce(lines, F.array().cast("array<string>")).alias("lines"))
    rows = numbered.join(before, ["WKTH_WKTP_id", "version"], "left").join(texts, "WKTH_id").join(
        texts.select(F.col("WKTH_id").alias("_before"), F.col("lines").alias("old")), "_before", "left")
    changed = F.col("lines") != F.col("old")
    common = F.coalesce(_common(F.when(changed, F.col("old")), F.when(changed, F.col("lines"))), F.when(F.col("old").isNotNull(), F.size("lines")), F.lit(0))
    counted = rows.withColumn("common", common).select(
        "WKTH_id", "WKTH_WKTP_id", "IdCommunity", (F.col("version") + 1).cast("int").alias("version"),
        (F.size("lines") - F.col("common")).alias("added"), (F.coalesce(F.size("old"), F.lit(0)) - F.col("common")).alias("removed"))
    return counted.withColumn("migrate", (F.col("version") == 1) | (F.col("added") > 0) | (F.col("removed") > 0))


def wiki_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines added and removed by each version of a wiki topic, and whether it is worth migrating."""
    return build_version_changes(spark.read.schema(WIKI_VERSIONS).parquet(table_path(source_dir, "wiki_topichistory")))


def write_versions_to_migrate(versions: DataFrame, out_dir: str) -> None:
    """Write the whole rows of the versions that changed something."""
    wanted = build_version_changes(versions).where("migrate").select("WKTH_id", "version")
    versions.join(wanted, "WKTH_id").write.mode("overwrite").parquet(out_dir)
