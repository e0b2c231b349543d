"""Whitens embeddings: projects them on their principal components and scales each to variance 1.

Spark sums the products of the centred entries, which are whole numbers, in every
task.  The eigenvectors of the covariance start as those of a single-precision
solver and are corrected by matrix products in extended precision until they stop
changing; those of nearly equal eigenvalues are told apart by a solver of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.texts import table

SCALE = 64
COMPONENTS = 32
ROWS_AT_ONCE = 1024
ROUNDS = 12

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Whitening:
    """How to whiten the vectors it was fitted on: their number, whole-number centre, and what their sum exceeds n centres by.

    ``components`` has one column per direction, by falling variance."""

    n: int
    centre: np.ndarray
    excess: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.excess / max(1, self.n)) @ self.components / np.sqrt(self.variances)


def rounded_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows (vec_id, x) with each entry as floor(scale * entry); vectors that are null or have null or non-finite entries are left out."""
    fine = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(embedding).isNotNull() & fine).select(
        F.col(vec_id).alias("vec_id"), F.transform(embedding, lambda c: F.floor(scale * c.cast("double"))).alias("x"))


def _centred(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and centred entries of some rows at a time; missing entries of shorter vectors count as 0."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            ids, lists = batch.slice(at, ROWS_AT_ONCE).columns
            ends = lists.offsets.to_numpy()
            rows = np.zeros((len(lists), len(centre)), np.int64)
            rows[np.arange(len(centre)) < np.diff(ends)[:, None]] = lists.values.to_numpy()[ends[0] : ends[-1]]
            yield ids, rows - centre


def covariance(rows: DataFrame, n: int, centre: np.ndarray, width: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``values`` of the centred rows, which has ``width`` columns.

    What a task returns and the driver gathers depends on the width alone.
    ``values`` lie about 0, so the correction for their exact mean is small."""
    pairs = np.triu_indices(width + 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for _, part in _centred(batches, centre):
            part = np.hstack([values(part), np.ones((len(part), 1))])
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(i) for i in pairs] + [pa.array(total[pairs])], ["i", "j", "s"])

    sums = rows.mapInArrow(multiply, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toArrow()
    product = np.zeros((width + 1, width + 1), np.longdouble)
    i, j, s = (column.to_numpy() for column in sums.columns)
    product[i, j] = product[j, i] = s
    mean = product[-1, :-1] / max(1, n)
    return product[:-1, :-1] / max(1, n) - np.outer(mean, mean)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix, right to double precision.

    Each round measures how far the vectors are from being orthogonal and from
    making the matrix diagonal, and removes both errors to first order, so the
    number of right digits doubles.  Where two eigenvalues are closer than the
    error, that correction would be a division by almost nothing: such groups
    are solved as small matrices of their own, shifted by their mean.  What is
    left after ``ROUNDS`` is the limit that the closest eigenvalues set."""
    size = np.abs(matrix).max(initial=0) or 1
    a, one = (matrix / size).astype(np.longdouble), np.eye(len(matrix), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    least = 4 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(ROUNDS):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(np.diag(s))
        error = 2 * (np.linalg.norm(off) + np.linalg.norm(a) * np.linalg.norm(r))
        gaps = values - values[:, None]
        close = np.abs(gaps) <= error
        turn = np.where(close, 0, (s + r * (values + values[:, None]) / 2) / np.where(close, 1, gaps))
        step = r / 2 + turn
        x = x + x @ step
        if max(np.abs(step).max(initial=0), np.abs(off[close]).max(initial=0)) < least:
            break
        order = np.argsort(values)
        for group in np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1):
            if len(group) > 1:
                part = x[:, group]
                inner = part.T @ (a @ part - values[group].mean() * part)
                inner /= np.abs(inner).max() or 1
                x[:, group] = part @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1]
    for _ in range(2):
        x = x + x @ ((one - x.T @ x) / 2)
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learns from all rows of ``rounded_vectors``.

    Directions without variance can't be scaled, so there are no more
    components than dimensions in which the vectors really differ."""
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    sums = np.zeros(width, object)
    for place, total in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)"))).collect():
        sums[place] = int(total)
    centre = np.array([round(total / n) for total in sums], np.int64)
    variance = covariance(rows, n, centre, width, lambda part: part)
    values, vectors = eigenvectors(variance)
    total = np.trace(variance)
    kept = min(components, int((values > total * width * np.finfo(np.float64).eps).sum()))
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(width)]) if width else np.ones(0)
    excess = np.array([total - n * int(c) for total, c in zip(sums, centre, strict=True)], np.int64)
    return Whitening(n, centre, excess, (vectors * signs)[:, :kept].astype(np.float64), values[:kept].astype(np.float64), float(total))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened and explained.

    ``deviation`` is the squared distance from the mean times n squared, exact;
    null if it doesn't fit in 64 bits.  ``explained`` is the component's share
    of the whole variance."""
    count = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _centred(batches, model.centre):
            away = model.n * part - model.excess
            fits = ((model.n * part.astype(np.float64) - model.excess) ** 2).sum(axis=1) < 2.0**63
            columns = [
                ids.take(pa.array(np.repeat(np.arange(len(part)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                pa.array(np.full(len(part) * count, model.n)),
                pa.array(np.repeat((away**2).sum(axis=1), count), mask=np.repeat(~fits, count)),
                pa.array(model.apply(part).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(part))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double")


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    found = covariance(rows, model.n, model.centre, len(model.variances), model.apply)
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All vectors on their first 32 principal components, each with variance 1."""
    rows = rounded_vectors(table(spark, source_dir, "embeddings"))
    model = fit_whitening(rows)
    return whiten(rows, model).withColumn("identity_error", F.lit(identity_error(rows, model)))
