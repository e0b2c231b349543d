"""Column functions and readers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.sources.tables import table_path


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, as stored."""
    return spark.read.parquet(table_path(source_dir, name))


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows, of which Python workers get a thousand at a time: texts can be long, and workers keep the memory of their largest batch."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_array(text: Column, pattern: str) -> Column:
    """The words of a lower-cased text in order; a null text has none."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def shingle_hashes(words: Column, size: int | Column) -> Column:
    """64-bit hashes of each run of ``size`` consecutive words, in order."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def text_key(text: Column) -> Column:
    """Tells rows that share an id but not their text apart."""
    return F.xxhash64(text)


def bounded_sample(rows: DataFrame, key: Column, bound: int) -> DataFrame:
    """About ``bound`` rows, chosen by a hash of their key; all of them if there are fewer.

    The choice depends on the keys alone, so a task that runs again reads the
    same rows."""
    total = rows.count()
    if total <= bound:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * bound / total))
