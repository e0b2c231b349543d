"""Request outbox: the target service takes form posts of indexed fields
(``users[3][email]=...``).  Instead of posting row by row, a job turns each
row into one parameter row per field, grouped by block, so the loader sends
one request per (endpoint, block) straight from the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outbox(df: DataFrame, endpoint: str, array_name: str, block_col: str, index_col: str,
           fields: Mapping[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``fields`` into (endpoint, [keys...], block_id, param, value)
    rows with ``param = '<array_name>[<idx>][<field>]'``; ``keys`` are extra
    columns that name the request together with the block (e.g. the course)."""
    pairs = F.array(*[F.struct(F.lit(k).alias("field"), v.cast("string").alias("value")) for k, v in fields.items()])
    exploded = df.select(*keys, F.col(block_col).alias("block_id"), F.col(index_col).alias("_idx"),
                         F.explode(pairs).alias("_p"))
    return exploded.select(
        F.lit(endpoint).alias("endpoint"), *keys,
        F.col("block_id").cast("int").alias("block_id"),
        F.concat(F.lit(f"{array_name}["), F.col("_idx").cast("string"), F.lit("]["), F.col("_p.field"), F.lit("]")).alias("param"),
        F.col("_p.value").alias("value"),
    )


def parameter_rows(df: DataFrame, endpoint: str, keys: list[str], parameters: dict[str, Column]) -> DataFrame:
    """One row per parameter of each request (endpoint, [keys...], param, value)."""
    pairs = F.array(*(F.struct(F.lit(name).alias("param"), value.cast("string").alias("value"))
                      for name, value in parameters.items()))
    return df.select(F.lit(endpoint).alias("endpoint"), *keys, F.inline(pairs))
