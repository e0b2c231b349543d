"""Row numbering within a key, and request blocks.

The load stage sends rows in numbered blocks (100 accounts, 10 enrolments of
one course, ...).  A ``row_number`` window partitioned by the key would sort
all rows of a key in a single task, and one course may hold a large share of
all enrolments; a global numbering would even put every row in one task.

``row_index`` instead range-partitions the rows on (key, order) so a hot key
is spread over many tasks, tags each row with its physical position, and
adds per-partition offsets computed from a small table of counts (one row per
partition and key).  The tagged rows are checkpointed first so that both
branches see the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trasloco.operators.lineage import stabilise


def _tagged(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """The rows range-partitioned and sorted by ``keys``, with their partition and place, checkpointed."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return stabilise(ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()))


def row_index(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], name: str = "row_number") -> DataFrame:
    """Add ``name``: the 0-based position of each row within ``partition_by``
    in the order ``order_by`` (ascending, nulls first).  ``order_by`` must be
    total within a key for the numbering to be deterministic."""
    tagged = _tagged(df, [F.col(c) for c in partition_by] + [F.col(c) if isinstance(c, str) else c for c in order_by])
    if not partition_by:
        return _global_index(tagged, name)
    stats = tagged.groupBy("_pid", *partition_by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    w = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0).cast("long")))
    o = offsets.select(
        F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_ok_{c}") for c in partition_by], "_first", "_off"
    )
    cond = [tagged["_pid"] == o["_opid"]] + [tagged[c].eqNullSafe(o[f"_ok_{c}"]) for c in partition_by]
    joined = tagged.join(o, reduce(lambda a, b: a & b, cond), "inner")
    out = joined.withColumn(name, F.col("_off") + F.col("_pos") - F.col("_first"))
    return out.drop("_pid", "_pos", "_opid", "_first", "_off", *[f"_ok_{c}" for c in partition_by])


def _global_index(tagged: DataFrame, name: str) -> DataFrame:
    """Numbering over all rows: the offsets come from the row count of each
    range partition (one small row per partition, as zipWithIndex does), so
    no step runs in a single task."""
    counts = sorted((r["_pid"], r["_first"], r["_cnt"]) for r in tagged.groupBy("_pid").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")).collect())
    rows, before = [], 0
    for pid, first, cnt in counts:
        rows.append((pid, first, before))
        before += cnt
    spark = tagged.sparkSession
    offsets = spark.createDataFrame(rows, "_opid int, _first long, _off long")
    joined = tagged.join(F.broadcast(offsets), tagged["_pid"] == offsets["_opid"], "inner")
    out = joined.withColumn(name, F.col("_off") + F.col("_pos") - F.col("_first"))
    return out.drop("_pid", "_pos", "_opid", "_first", "_off")


def running_total(df: DataFrame, order_by: Sequence[str], weight: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows that come before in the order ``order_by``.

    ``weight`` is a whole number and never null.  Each range partition adds up
    its own rows; what the partitions before it hold is one number for each."""
    tagged = _tagged(df, [F.col(c) for c in order_by])
    before, rows = 0, []
    for pid, total in sorted(tagged.groupBy("_pid").agg(F.sum(weight)).collect()):
        rows.append((pid, before))
        before += total
    offsets = df.sparkSession.createDataFrame(rows, "_pid int, _off long")
    here = F.sum(weight).over(Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1))
    within = tagged.withColumn(name, F.coalesce(here, F.lit(0)))
    return within.join(F.broadcast(offsets), "_pid").withColumn(name, F.col(name) + F.col("_off")).drop("_pid", "_pos", "_off")


def with_blocks(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], size: int,
                block_col: str = "block_id", index_col: str | None = None) -> DataFrame:
    """Number rows within ``partition_by`` and cut them into blocks of ``size``:
    ``block_id = floor(n / size)`` and optionally ``index_col = n mod size``.
    Every row is kept; the last block of a key may be partial."""
    numbered = row_index(df, partition_by, order_by, "_n")
    numbered = numbered.withColumn(block_col, F.floor(F.col("_n") / F.lit(size)).cast("int"))
    if index_col:
        numbered = numbered.withColumn(index_col, F.pmod(F.col("_n"), F.lit(size)).cast("int"))
    return numbered.drop("_n")
