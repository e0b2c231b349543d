"""Completion rules: an activity opens when its source activities are completed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.operators.layers import layers
from trasloco.operators.lineage import stabilise
from trasloco.sources.tables import Source


def live_rules(rules: DataFrame, activities: DataFrame) -> DataFrame:
    """Distinct (source, target) of the rules between activities that exist and aren't deleted."""
    live = activities.where(~F.col("_Deleted")).select("Id").distinct()
    pairs = rules.select(F.col("IdSource").alias("source"), F.col("IdDestination").alias("target")).distinct()
    return pairs.join(live.withColumnRenamed("Id", "source"), "source", "left_semi").join(
        live.withColumnRenamed("Id", "target"), "target", "left_semi").select("source", "target")


def order_activities(edges: DataFrame) -> DataFrame:
    """One row per activity named in a rule: when it opens, or why it never does."""
    return layers(stabilise(edges)).select(F.col("node").alias("IdActivity"), F.col("step").cast("int").alias("step"), "loop", F.col("step").isNull().alias("locked"))


def completion_rule_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The step at which each activity opens, and the loops of rules that lock every learner out.

    An activity without sources opens at step 1, any other one step after the
    last of its sources.  Activities in a loop, and all that depend on one,
    are locked; ``loop`` is the smallest id of the activity's loop."""
    s = Source(spark, source_dir)
    return order_activities(live_rules(s.table("ep_rule_completion"), s.ep_activity))


def rules_in_loops(edges: DataFrame, order: DataFrame) -> DataFrame:
    """The rules (source, target, loop) of which at least one has to go for a loop to open."""
    ends = order.where("loop IS NOT NULL").select("IdActivity", "loop")
    return edges.join(ends.withColumnRenamed("IdActivity", "source"), "source").join(
        ends.withColumnRenamed("IdActivity", "target"), ["target", "loop"]).select("source", "target", "loop")


def write_rules_in_loops(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Write the rules that keep activities locked, for someone to remove one of each loop."""
    s = Source(spark, source_dir)
    edges = stabilise(live_rules(s.table("ep_rule_completion"), s.ep_activity))
    rules_in_loops(edges, order_activities(edges)).write.mode("overwrite").parquet(out_dir)
