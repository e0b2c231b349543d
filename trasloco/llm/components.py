"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trasloco.operators.lineage import stabilise


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for each linked node but the smallest of its component, which names it.

    ``links`` has two columns of node ids.  Each round moves the neighbours of
    a node to the smallest of them, first those above the node, then those
    below, until every node is linked to its component's smallest node alone.
    That takes about as many rounds as the number of nodes has digits.  Every
    step is a join or an aggregation by node, so links of a hot node spread
    over tasks, and each round is checkpointed."""
    a, b = (F.col(c) for c in links.columns)
    now = stabilise(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    mark = _fingerprint(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("to"))
        up = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("to").alias("low")).distinct()
        least = up.groupBy("node").agg(F.min("low").alias("to"))
        down = up.join(least, "node").select(F.inline(F.array(F.struct(F.col("node"), F.col("to").alias("low")), F.struct(F.col("low").alias("node"), F.col("to").alias("low")))))
        now = stabilise(down.where("node != low").distinct())
        before, mark = mark, _fingerprint(now)
        if mark == before:
            break
    return now.select("node", F.col("low").alias("component"))
