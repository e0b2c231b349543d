"""What changed between two versions of a large table.

Rows are summed up by ranges of their key first.  Only ranges whose sums differ
are compared row by row, so a second migration run shuffles what changed and its
neighbours rather than both tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_RANGE = 1024


def _range_of(key: str, size: int) -> Column:
    return F.floor(F.col(key) / F.lit(size)).alias("range")


def range_sums(table: DataFrame, key: str, size: int = KEYS_PER_RANGE) -> DataFrame:
    """(range, rows, mixed, total): what tells two versions of a range of keys apart.

    Small enough to be kept beside an extract, in place of reading it again."""
    columns = sorted(table.columns)
    nulls = F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns))  # a hash passes over nulls
    content = F.xxhash64(*columns, nulls)
    return table.groupBy(_range_of(key, size)).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(content).alias("mixed"), F.sum(F.shiftright(content, 24)).alias("total"))


def changed_rows(earlier: DataFrame, later: DataFrame, key: str, size: int = KEYS_PER_RANGE) -> DataFrame:
    """One row per key that differs: (key, change, columns, earlier, later), the last two as structs of the whole rows.

    ``change`` is 'new', 'gone' or 'changed', and ``columns`` lists the names of
    the columns that changed.  Nulls equal each other only.  The key is a whole
    number that occurs once in each version."""
    sums = [range_sums(t, key, size).select("range", F.struct("rows", "mixed", "total").alias(name)) for name, t in (("a", earlier), ("b", later))]
    differ = sums[0].join(sums[1], "range", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("range")
    before, after = (t.withColumn("range", _range_of(key, size)).join(differ, "range", "left_semi").select(F.col(key), F.struct(*later.columns).alias(name))
                     for name, t in (("earlier", earlier), ("later", later)))
    both = before.join(after, key, "full")
    names = F.array_compact(F.array(*(F.when(~F.col("earlier")[c].eqNullSafe(F.col("later")[c]), F.lit(c)) for c in later.columns)))
    change = F.when(F.col("earlier").isNull(), "new").when(F.col("later").isNull(), "gone").otherwise("changed")
    rows = both.select(key, change.alias("change"), F.when(change == "changed", F.array_join(names, ",")).otherwise("").alias("columns"), "earlier", "later")
    return rows.where("change != 'changed' OR columns != ''")
