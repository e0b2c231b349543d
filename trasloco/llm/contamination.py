"""Finds passages of benchmark items in documents.

Each benchmark item is cut into windows of consecutive words.  A window is
treated as a set of word shingles that a document must contain as a whole, so
its rarest shingle has to occur: only that one is joined with the documents.
The position of the shingle then says where the window would lie, which must
be inside the document, and the words there are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.texts import shingle_hashes, table, text_key, word_array
from trasloco.operators.lineage import stabilise

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
SHINGLE = 3
#: Characters of benchmark windows that are sent to every executor at once.
BLOCK_CHARACTERS = 16_000_000


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """Rows (item, window_id, window): every run of ``length`` words, or all words of a shorter item."""
    words = items.select(F.col(item_id).cast("string").alias("item"), word_array(F.col(text), WORD).alias("words")).where("size(words) > 0 AND item IS NOT NULL")
    span = F.least(F.lit(length), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - span + 1)
    windows = words.select("item", F.explode(F.array_distinct(F.transform(starts, lambda i: F.slice("words", i, span)))).alias("window"))
    return windows.select("item", F.xxhash64("window").alias("window_id"), "window")


def _occurrences(docs: DataFrame, windows: DataFrame, shingle: int) -> DataFrame:
    """Where the windows (window_id, window) of one block lie in the documents (id, version, words)."""
    parts = windows.select("window_id", "window", F.posexplode(shingle_hashes(F.col("window"), shingle)).alias("offset", "shingle"))
    placed = docs.select("id", "version", "words", F.posexplode(shingle_hashes(F.col("words"), shingle)).alias("at", "shingle"))
    frequency = placed.select("shingle").join(F.broadcast(parts.select("shingle").distinct()), "shingle").groupBy("shingle").count()
    # A window with a shingle that no document has can't occur: it gets no row here.
    known = parts.join(frequency, "shingle", "left").groupBy("window_id", "window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest")
    ).where("rarest.count > 0").select("window_id", "window", "rarest.shingle", "rarest.offset")
    start, size = F.col("at") - F.col("offset"), F.size("window")
    return placed.join(F.broadcast(known), (placed["shingle"] == known["shingle"]) & (start >= 0) & (start + size <= F.size("words")) & (F.slice("words", start + 1, size) == F.col("window"))).select(
        "id", "version", "window_id", start.alias("start"), (start + size).alias("end")
    )


def _covered(spans: Column) -> Column:
    """Number of positions inside the spans (start, end), overlaps counted once."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("sum")),
        lambda so, s: F.struct(F.greatest(so["upto"], s["end"]).alias("upto"), (so["sum"] + F.greatest(F.lit(0), s["end"] - F.greatest(so["upto"], s["start"]))).alias("sum")),
        lambda so: so["sum"],
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", length: int = WINDOW) -> DataFrame:
    """For each document row: id, version, n_words, n_hit and the ids of the items found.

    A word is hit if it lies in any occurrence of a window.  ``version`` is a
    hash of the text, so that rows with one id and several texts stay apart;
    repeated rows give repeated results.  Null and empty texts have no words,
    items without words or id are never found, and item ids are returned as
    sorted strings.  Benchmarks of any size are compared in blocks that are
    small enough to be sent to every executor."""
    base = docs.select(F.col(doc_id).alias("id"), text_key(F.col(text)).alias("version"), F.col(text).alias("text"))
    worded = base.select("id", "version", word_array(F.col("text"), WORD).alias("words"))
    windows = stabilise(item_windows(items, item_id, item_text, length))
    distinct = windows.groupBy("window_id").agg(F.first("window").alias("window")).withColumn("shingle", F.least(F.lit(SHINGLE), F.size("window")))
    sizes = distinct.groupBy("shingle").agg(F.sum(F.length(F.array_join("window", " "))).alias("characters")).collect()
    blocks = [(row["shingle"], part, 1 + row["characters"] // BLOCK_CHARACTERS) for row in sizes for part in range(1 + row["characters"] // BLOCK_CHARACTERS)]
    found = [_occurrences(worded, distinct.where((F.col("shingle") == shingle) & (F.pmod("window_id", F.lit(parts)) == part)), shingle) for shingle, part, parts in blocks]
    none = worded.where("false").select("id", "version", F.lit(0).cast("long").alias("window_id"), F.lit(0).alias("start"), F.lit(0).alias("end"))
    hits = stabilise(reduce(DataFrame.unionByName, found, none).distinct())
    covered = hits.groupBy("id", "version").agg(_covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"))
    named = hits.select("id", "version", "window_id").distinct().join(windows.select("window_id", "item"), "window_id").groupBy("id", "version").agg(F.array_sort(F.collect_set("item")).alias("items"))
    counted = base.select("id", "version", F.coalesce(F.size(word_array(F.col("text"), WORD)), F.lit(0)).alias("n_words"))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])
    both = covered.join(named, same(covered, named)).select(covered["id"], covered["version"], "n_hit", "items")
    return counted.join(both, same(counted, both), "left").select(
        counted["id"], counted["version"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated(percent: int = 5) -> Column:
    """Whether benchmark passages make up at least ``percent`` of the words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that benchmark passages don't make up to a twentieth or more, with all their columns."""
    found = benchmark_overlap(docs, items).where(contaminated()).select("id", "version").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["id"]) & (text_key(docs["text"]) == found["version"]), "left_anti")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of how many items."""
    found = benchmark_overlap(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
