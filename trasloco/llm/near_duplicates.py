"""Groups documents that are copies or near copies of each other.

A document is the set of its word shingles.  Circulant MinHash sketches each
set with two permutations: the first spreads the shingles over a ring, the
second gives the ring's places their ranks, and shifting it by one place after
the other yields all coordinates.  Sets that agree on a band of coordinates
meet in a bucket, and links are confirmed on the full sets.

A bucket never emits all its pairs.  Its members are compared with the most
central of them, and once these links are joined into components, only members
of other components in the same bucket are compared, if the shingles that each
has for itself leave the similarity possible.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.components import connected_components
from trasloco.llm.texts import in_small_batches, shingle_hashes, table, word_array
from trasloco.operators.lineage import stabilise

WORD = r"[^\x20\x09-\x0D]+"
RING = 1 << 20
ROWS = 6
#: Chance that a pair at the threshold meets in no bucket.
MISS = 1e-6
#: Rows (two longs each) that may be sent to every executor.
BROADCAST_ROWS = 1_000_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bands_for(percent: int) -> int:
    """Number of bands that keeps the chance to miss a pair at the threshold below ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def _permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of each shingle on the ring, and for each place the ranks of the ``length`` places from there on."""
    rng = np.random.default_rng(20_201)
    places, ranks = rng.permutation(RING), rng.permutation(RING).astype(np.int32)
    return places, np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:length]]), length)


def _band_keys(bands: int):
    """Arrow function from sets of shingle hashes to one 64-bit key per band."""

    made = []

    def keys(sets: pa.Array) -> pa.Array:
        if not made:
            made.append(_permutations(bands * ROWS))
        places, shifted = made[0]
        ends = sets.offsets.to_numpy()
        starts = places[sets.values.to_numpy()[ends[0] : ends[-1]] & (RING - 1)]
        ends = ends - ends[0]
        sketch = np.empty((len(sets), bands * ROWS), np.int32)
        for i in range(len(sets)):
            sketch[i] = RING
            for at in range(ends[i], ends[i + 1], 8192):
                np.minimum(sketch[i], shifted[starts[at : min(at + 8192, ends[i + 1])]].min(axis=0), out=sketch[i])
        rng = np.random.default_rng(20_202)
        factors = rng.integers(1, 1 << 62, (bands, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        mixed = (sketch.reshape(len(sets), bands, ROWS).astype(np.uint64) * factors).sum(axis=2, dtype=np.uint64)
        mixed ^= mixed >> np.uint64(31)
        return pa.ListArray.from_arrays(np.arange(0, len(sets) * bands + 1, bands, dtype=np.int32), mixed.view(np.int64).ravel())

    return F.arrow_udf(keys, "array<bigint>")


def shingle_sets(docs: DataFrame, key: str, shingle: int) -> DataFrame:
    """Rows (key, shingles) from rows with a ``text``: the sorted distinct hashes of its shingles.

    A text of fewer words is one shingle; a text without words has none."""
    worded = docs.select(key, word_array(F.col("text"), WORD).alias("words"))
    hashes = F.when(F.size("words") > 0, shingle_hashes(F.col("words"), F.least(F.lit(shingle), F.size("words")))).otherwise(F.array().cast("array<bigint>"))
    return worded.select(key, F.sort_array(F.array_distinct(hashes)).alias("shingles"))


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets have ``percent`` of their union in common."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets whose similarity reaches the threshold."""
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(one, "a").join(two, "b").where(_alike("of_a", "of_b", percent)).select("a", "b")


def _buckets(classes: DataFrame) -> DataFrame:
    """Rows (bucket, set_id, n, hub, hub_n) of the buckets with several sets; the hub is the set that meets most others."""
    placed = classes.select("set_id", "n", F.explode("bands").alias("bucket"))
    shared = placed.join(placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket")
    shared = stabilise(shared)
    central = shared.groupBy("set_id").agg(F.sum("members").alias("met"))
    hubs = shared.join(central, "set_id").groupBy("bucket").agg(F.max(F.struct("met", "set_id", "n")).alias("hub"))
    return stabilise(shared.join(hubs, "bucket").select("bucket", "set_id", "n", F.col("hub.set_id").alias("hub"), F.col("hub.n").alias("hub_n")))


def _remaining_links(buckets: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that share a bucket but no component yet.

    The sets are compared inside the join, so it returns links and not pairs."""
    components = connected_components(links).withColumnsRenamed({"node": "set_id"})
    labelled = buckets.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")).select("bucket", "set_id", "n", "component")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main")).where("low != high").select("bucket", "main")
    members = stabilise(labelled.join(mixed, "bucket"))
    single = members.select("set_id").distinct().join(sets, "set_id").select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id")).where("sets = 1")
    own = single.groupBy("set_id").agg(F.count("*").alias("own"))
    members = members.join(own, "set_id", "left").withColumn("own", F.coalesce("own", F.lit(0))).where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
    members = members.join(sets, "set_id")
    one = members.where("component != main").select("bucket", F.col("set_id").alias("a"), F.col("own").alias("own_a"), F.col("component").alias("of_a"), F.col("shingles").alias("set_a"))
    two = members.select("bucket", F.col("set_id").alias("b"), F.col("own").alias("own_b"), F.col("component").alias("of_b"), F.col("shingles").alias("set_b"))
    common_a, common_b = F.size("set_a") - F.col("own_a"), F.size("set_b") - F.col("own_b")
    possible = 100 * F.least(common_a, common_b) >= percent * (F.col("own_a") + F.col("own_b") + F.greatest(common_a, common_b))
    links = one.join(two, (one["bucket"] == two["bucket"]) & (F.col("of_a") != F.col("of_b")) & possible & _alike("set_a", "set_b", percent))
    return links.select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one for each row of ``docs``.

    Documents whose shingle sets have at least ``percent`` of their union in
    common are linked; ``component_id`` is the smallest id that links lead to,
    and the document with that id is kept.  Texts that are null or have no
    words are linked with nothing.  Rows without an id are kept, with a null
    component.  Rows that repeat an id count as one document, linked by any of
    its texts."""
    named = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = stabilise(shingle_sets(named, "doc_id", shingle).select("doc_id", F.size("shingles").alias("n"), F.xxhash64("shingles").alias("set_id"), _band_keys(bands_for(percent))("shingles").alias("bands")))
    worded = sketches.where("n > 0 AND doc_id IS NOT NULL")
    classes = stabilise(worded.groupBy("set_id", "n").agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands")))
    buckets = _buckets(classes)
    firsts = stabilise(buckets.select("set_id").distinct().join(classes.select("set_id", F.col("first").alias("doc_id")), "set_id"))
    known = firsts.count()
    needed = F.broadcast(firsts) if known <= BROADCAST_ROWS else firsts
    # Rows that repeat an id may have another text: they are told apart once the sets are written.
    sets = stabilise(shingle_sets(named.join(needed, "doc_id"), "set_id", shingle)).where(F.xxhash64("shingles") == F.col("set_id"))
    if sets.count() > known:  # rows that repeat id and text would be paired with each other
        sets = stabilise(sets.dropDuplicates(["set_id"]))
    fits = 100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")
    links = stabilise(_confirmed(buckets.where((F.col("set_id") != F.col("hub")) & fits).select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct(), sets, percent))
    links = links.unionByName(_remaining_links(buckets, links, sets, percent))
    first = classes.select("set_id", "first")
    near = links.join(first.toDF("a", "one"), "a").join(first.toDF("b", "two"), "b").select("one", "two")
    copies = worded.join(first, "set_id").where("doc_id != first").select("doc_id", "first")
    components = connected_components(near.union(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    A document is known by its id and text, so rows without an id and rows that
    repeat one are compared like all others.  The smallest id stays, and a
    document without an id only where no copy has one.  Rows without words all
    stay."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("of_text"))
    keyed = docs.withColumn("document_key", key)
    groups = near_duplicate_groups(keyed, "document_key").groupBy("doc_id").agg(F.min("kept").alias("kept"), F.max("n_shingles").alias("n"), F.count("*").alias("times"))
    several = stabilise(groups.where("NOT kept OR (times > 1 AND n > 0)").select(F.col("doc_id").alias("document_key"), "kept"))
    single = keyed.join(several, "document_key", "left_anti")
    repeated = keyed.join(several.where("kept").select("document_key"), "document_key").dropDuplicates(["document_key"])
    return single.select(docs.columns).unionByName(repeated.select(docs.columns))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles, and the one of each that stays."""
    return near_duplicate_groups(table(spark, source_dir, "documents"), shingle=3, percent=85)
