"""Profiles of the source extract, kept as sketches that can be merged.

A summary holds, per table and column, the number of rows and nulls, a sketch of
the distinct values and one of the order of the numbers.  Summaries of parts of
a table, or of extracts that follow each other, merge into one of the whole
without reading any of the rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DataType, IntegerType, LongType, NumericType, StringType, TimestampNTZType

from trasloco.sources.handoff import scratch_folder
from trasloco.sources.schemas import SOURCE_TABLES
from trasloco.sources.tables import read_table

#: Standard error of the distinct values 0.8 %, of a quantile's rank about 0.2 %.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1600


def _hashable(column: Column, kind: DataType) -> Column:
    """The value in a type that the sketch takes, different values staying different."""
    if isinstance(kind, (IntegerType, LongType, StringType, BinaryType)):
        return column
    if isinstance(kind, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), column)
    return column.cast("int") if isinstance(kind, BooleanType) else column.cast("string")


def summarise(df: DataFrame, table: str) -> DataFrame:
    """(table, column, rows, nulls, values, numbers): one row per column, in one pass over the table."""
    parts = []
    for field in df.schema:
        column = F.col(field.name)
        numbers = F.kll_sketch_agg_double(column.cast("double"), QUANTILE_SIZE) if isinstance(field.dataType, NumericType) else F.lit(None).cast("binary")
        parts.append(F.struct(F.lit(table).alias("table"), F.lit(field.name).alias("column"), F.count(F.lit(1)).alias("rows"), F.count(column).alias("filled"),
                              F.hll_sketch_agg(_hashable(column, field.dataType), DISTINCT_BITS).alias("values"), numbers.alias("numbers")))
    return df.agg(F.array(*parts).alias("parts")).select(F.inline("parts"))


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """The summary of all rows that the given ones were made of."""
    return reduce(DataFrame.unionByName, summaries).groupBy("table", "column").agg(
        F.sum("rows").alias("rows"), F.sum("filled").alias("filled"), F.hll_union_agg("values").alias("values"), F.kll_merge_agg_double("numbers").alias("numbers"))


def profile(summary: DataFrame) -> DataFrame:
    """Rows, nulls, and estimates of the distinct values and the median of each column."""
    median = F.when(F.kll_sketch_get_n_double("numbers") > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(0.5)))
    return summary.select("table", "column", "rows", (F.col("rows") - F.col("filled")).alias("nulls"),
                          F.coalesce(F.hll_sketch_estimate("values"), F.lit(0)).cast("double").alias("distinct"), median.alias("median"))


def extract_profile(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of every column of the extract, from the summary that it writes to ``out_dir``.

    Without a folder the summary goes to a new one below the session's checkpoint folder."""
    folder = out_dir or scratch_folder(spark, "profile")
    tables = [summarise(read_table(spark, source_dir, name), name) for name in SOURCE_TABLES]
    reduce(DataFrame.unionByName, tables).write.mode("overwrite").parquet(folder)
    return profile(spark.read.parquet(folder))
