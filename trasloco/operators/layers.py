"""Order and loops of a directed graph, in rounds of joins.

A graph is a table of distinct edges (source, target).  Every round passes over
the edges that are left and is checkpointed.  The number of rounds depends on
the longest way through the graph, not on its number of nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trasloco.operators.lineage import stabilise


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("target").alias("source"), F.col("source").alias("target"))


def _peel(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Take the edges away whose source nothing leads to, until there are none.

    Returns the edges taken in each round, and those left: they lie in a loop or behind one."""
    taken = []
    while True:
        led = edges.select(F.col("target").alias("source")).distinct().withColumn("_led", F.lit(True))
        marked = stabilise(edges.join(led, "source", "left"))
        edges = marked.where("_led").select("source", "target")
        first = marked.where("_led IS NULL").select("source", "target")
        if first.isEmpty():
            return taken, edges
        taken.append(first)


def _core(edges: DataFrame) -> DataFrame:
    """The edges that lie in loops or between two of them."""
    return _reversed(_peel(_reversed(_peel(edges)[1]))[1])


def _least_before(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest node that leads to each node, itself included."""
    nodes = edges.select(F.col("source").alias("node")).unionByName(edges.select(F.col("target").alias("node"))).distinct()
    found = stabilise(nodes.withColumn("least", F.col("node")))
    while True:
        spread = edges.join(found.withColumnRenamed("node", "source"), "source").select(F.col("target").alias("node"), "least", F.lit(None).cast("long").alias("_own"))
        own = found.select("node", "least", F.col("least").alias("_own"))
        found = stabilise(own.unionByName(spread).groupBy("node").agg(F.min("least").alias("least"), F.max("_own").alias("_own")))
        if found.where("least < _own").isEmpty():
            return found.select("node", "least")
        found = found.select("node", "least")


def _loops(edges: DataFrame) -> DataFrame:
    """(node, loop) for each node that leads to itself; ``loop`` is the smallest node that it leads to and that leads to it.

    All nodes get the smallest node that leads to them.  Those that lead back to
    it, by way of nodes with the same one, are a loop.  Every pass finds the
    loops that no other loop leads to, at least, and leaves the rest to the next."""
    found, edges = [], stabilise(_core(edges))
    nothing = edges.select(F.col("source").alias("node"), F.col("source").alias("loop")).limit(0)
    while not edges.isEmpty():
        least = _least_before(edges)
        of_source = least.select(F.col("node").alias("source"), "least")
        of_target = least.select(F.col("node").alias("target"), "least")
        inner = edges.join(of_source, "source").join(of_target, ["target", "least"])
        back = _least_before(_reversed(_core(inner.select("source", "target"))))
        members = stabilise(back.join(least, ["node", "least"]).select("node", F.col("least").alias("loop")))
        found.append(members)
        rest = edges.join(members.select(F.col("node").alias("source")), "source", "left_anti")
        edges = _core(rest.join(members.select(F.col("node").alias("target")), "target", "left_anti").select("source", "target"))
    return reduce(DataFrame.unionByName, found, nothing)


def layers(edges: DataFrame) -> DataFrame:
    """(node, step, loop) for each node of an edge: ``step`` is 1 without sources, else 1 + the largest step of its sources.

    ``step`` is null for nodes in a loop and for all that such a node leads to.
    ``loop`` is the smallest node of the node's loop, null outside of loops."""
    taken, left = _peel(edges)
    reached = [edges.select(F.col("source").alias("node"), F.lit(1).alias("step"), F.lit(False).alias("stuck")),
               left.select(F.col("target").alias("node"), F.lit(1).alias("step"), F.lit(True).alias("stuck"))]
    reached += [part.select(F.col("target").alias("node"), F.lit(number).alias("step"), F.lit(False).alias("stuck"))
                for number, part in enumerate(taken, 2)]
    steps = reduce(DataFrame.unionByName, reached).groupBy("node").agg(F.max("step").alias("step"), F.bool_or("stuck").alias("stuck"))
    return steps.join(_loops(left), "node", "left").select("node", F.when(~F.col("stuck"), F.col("step")).alias("step"), "loop")
