"""Cutting lineage in iterative or multi-branch plans.

``stabilise`` materialises a DataFrame through a reliable checkpoint in the
folder the cluster names in ``spark.checkpoint.dir``.  A reliable checkpoint
survives the loss of executors (it is written to shared storage) and fixes
physical row positions, which matters for the row numbering operator.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    Taken from the SparkContext or from ``spark.checkpoint.dir``.  When
    neither is set it is the folder ``_checkpoints`` of the SQL warehouse,
    which every executor can reach by definition."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return context.getCheckpointDir()


def stabilise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the result."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stabilise_measured(df: DataFrame) -> DataFrame:
    """``stabilise``, with the real size of the rows for the plans of later joins.

    A checkpoint keeps the size that Spark estimated, and the estimate for a join
    is the product of its sides.  In a loop that joins the rows with themselves
    the number of its digits doubles every round, until it fills the driver's
    memory.  Stored rows are measured instead."""
    stored = df.persist(StorageLevel.DISK_ONLY)
    try:
        stored.count()
        return stabilise(stored.select("*"))
    finally:
        stored.unpersist()
