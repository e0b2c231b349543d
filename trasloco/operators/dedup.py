"""Keep one row per key.

``keep_max`` picks, per key, the row that is largest under a list of
ordering expressions.  It is an aggregation of ``max(struct(order…, row…))``
rather than a ``row_number`` window: the partial aggregate runs before the
shuffle, so a key holding a large share of the rows is reduced map-side and
never sorted in one task.

Struct comparison puts nulls first, so a null ordering value loses to any
non-null one ("null counts oldest").  To make a smaller value win (e.g. ties
broken by the smaller id), pass its negation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``order`` must be total within a key (end it with a unique column) for the
    result to be deterministic.  ``columns`` lists the payload to keep
    (default: every column that is not a key).
    """
    keys = list(keys)
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*order_fields, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def keep_min(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple (nulls first)."""
    keys = list(keys)
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*order_fields, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
