"""Exact search for the vectors with the largest inner products.

All vectors are scored against a block of queries, and the scores are counted
in a histogram for each query.  The bin that holds the k-th best score is cut
into bins again until it is one score wide.  A last pass keeps the vectors that
reach this score, smallest ids first among equals.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trasloco.llm.texts import table
from trasloco.operators.lineage import stabilise

BINS = 1024
QUERIES_PER_BLOCK = 2048
ROWS_AT_ONCE = 1024

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """Rows (vec_id, v) with each component as floor(scale * x); vectors with null or non-finite components are left out."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & fine).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(embedding, lambda x: F.floor(scale * x.cast("double"))).alias("v")
    )


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    ends = lists.offsets.to_numpy()
    sizes, flat = np.diff(ends), lists.values.to_numpy()[ends[0] : ends[-1]]
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows at a time: their ids, their scores for each query, and which of them aren't the query itself."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            own, rows = part.column(0).to_numpy(), _matrix(part.column(1), queries.shape[1])
            yield own, (queries @ rows.T.astype(queries.dtype)).astype(np.int64), own != ids[:, None]


def _histograms(ids: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, width: np.ndarray, need: np.ndarray) -> Callable:
    """Counts the scores from ``low`` up to ``high`` by query and bin; each task returns the highest bins only, as far down as the needed score can be."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = np.zeros(len(ids) * BINS, np.int64)
        for _, scores, other in _scores(batches, ids, queries):
            place = (scores - low[:, None]) // width[:, None]
            counted = other & (scores >= low[:, None]) & (scores < high[:, None])
            bins += np.bincount((place + np.arange(len(ids))[:, None] * BINS)[counted], minlength=len(bins))
        bins = bins.reshape(-1, BINS)
        above = bins[:, ::-1].cumsum(axis=1)[:, ::-1] - bins
        query, place = np.nonzero((bins > 0) & (above < need[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(bins[query, place])], ["query", "bin", "rows"])

    return count


def _best(ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Callable:
    """Returns the rows that reach their query's least score; each task keeps k of them at most."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty((0, 3), np.int64)
        for own, scores, other in _scores(batches, ids, queries):
            query, row = np.nonzero(other & (scores >= least[:, None]))
            found = np.concatenate([found, np.stack([query, own[row], scores[query, row]], axis=1)])
            found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
            first = np.searchsorted(found[:, 0], found[:, 0])
            found = found[np.arange(len(found)) - first < k]
        yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(found[:, 1]), pa.array(found[:, 2])], ["query_id", "vec_id", "score"])

    return keep


def _search_block(vectors: DataFrame, block: DataFrame, width: int, largest: int, k: int) -> DataFrame:
    rows = block.dropDuplicates(["vec_id"]).toArrow()
    ids, queries = rows.column("vec_id").to_numpy(), _matrix(rows.column("v").combine_chunks(), width)
    reach = np.abs(queries).sum(axis=1) * largest
    if reach.max(initial=0) < 1 << 53:
        queries = queries.astype(np.float64)  # exact, and much faster
    low, high, size, need = -reach, reach + 1, 2 * reach // BINS + 1, np.full(len(ids), k)
    while len(ids):
        counts = vectors.mapInArrow(_histograms(ids, queries, low, high, size, need), "query long, bin long, rows long").groupBy("query", "bin").agg(F.sum("rows").alias("rows"))
        upto = F.sum("rows").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        wanted = F.element_at(F.lit(need.tolist()), (F.col("query") + 1).cast("int"))
        holds = counts.withColumn("upto", upto).where((F.col("upto") >= wanted) & (F.col("upto") - F.col("rows") < wanted)).collect()
        found = np.zeros(len(ids), bool)
        for row in holds:
            query = row["query"]
            found[query] = True
            low[query] += row["bin"] * size[query]
            high[query] = low[query] + size[query]
            need[query] -= row["upto"] - row["rows"]
        low[~found], size[~found] = -reach[~found], 1  # fewer rows than asked for: all of them are wanted
        high[~found] = low[~found]
        if (size == 1).all():
            break
        size = (size - 1) // BINS + 1
    return vectors.mapInArrow(_best(ids, queries, low, k), "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k highest scores of each query, equal scores by id.

    A score is the inner product of two vectors whose components are rounded
    down to multiples of 1 / ``scale``; it must fit in 64 bits.  Missing
    components of shorter vectors count as 0.  Rows with the query's own id are
    no candidates; other rows that repeat an id each count.  Queries are taken
    in blocks of about ``QUERIES_PER_BLOCK``, whatever their number."""
    whole = stabilise(whole_vectors(vectors, vec_id, embedding, scale).withColumn("asks", F.coalesce(is_query, F.lit(False))))
    facts = whole.agg(F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0)), F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    blocks = 1 + facts[0] // QUERIES_PER_BLOCK
    rows = whole.select("vec_id", "v")
    found = [_search_block(rows, rows.where(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)), facts[1] or 0, facts[2] or 0, k) for i in range(blocks)]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches, in all vectors, of every vector whose id is divisible by 50."""
    return top_matches(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
