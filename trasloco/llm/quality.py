"""Scores the quality of texts with a small network over random-indexing word vectors.

Each word has a sparse random index vector, and its word vector adds up the
index vectors of the words beside it.  A document is the mean and the spread of
its words' vectors.  A network with one hidden layer turns them into a
probability, which a temperature fitted on texts set aside keeps honest.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.labelled import held_out, training_texts
from trasloco.llm.texts import in_small_batches, table

#: Words, and runs of punctuation, which tell markup and noise from prose.
TOKEN = r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+"
#: Words share this many vectors by a hash.
BUCKETS = 1 << 15
SIZE, HIDDEN = 48, 32
TRAINING_ROWS = 6_000
WORDS_AT_ONCE = 100_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, mean and scale of the features, both layers, and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def word_buckets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``buckets``, the vector number of each word of the text, in order."""
    words = docs.withColumn("buckets", F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0)))
    return words.withColumn("buckets", F.transform("buckets", lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def index_vectors() -> np.ndarray:
    """For each bucket a vector of zeros with four entries of 1 or -1."""
    rng = np.random.default_rng(11)
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    for _ in range(4):
        vectors[np.arange(BUCKETS), rng.integers(0, SIZE, BUCKETS)] = rng.choice([-1, 1], BUCKETS)
    return vectors


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Direction of the summed index vectors of each word's neighbours, plus half its own index vector."""
    index = index_vectors()
    context = np.zeros_like(index)
    for words in texts:
        for at in range(0, len(words) - 1, WORDS_AT_ONCE):
            left, right = words[at : at + WORDS_AT_ONCE], words[at + 1 : at + 1 + WORDS_AT_ONCE]
            left = left[: len(right)]
            for word, beside in ((left, right), (right, left)):
                order = np.argsort(word, kind="stable")
                first = np.flatnonzero(np.diff(word[order], prepend=-1))
                context[word[order][first]] += np.add.reduceat(index[beside[order]], first, axis=0)
    return (context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1) + index / 4).astype(np.float32)


def features(words: np.ndarray, ends: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and the log of its length; ``ends`` has where each text starts and ends."""
    out = np.zeros((len(ends) - 1, 2 * SIZE + 1), np.float32)
    for i, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        total, square = np.zeros(SIZE), np.zeros(SIZE)
        for at in range(start, end, WORDS_AT_ONCE):
            part = vectors[words[at : min(end, at + WORDS_AT_ONCE)]]
            total += part.sum(axis=0)
            square += np.einsum("ij,ij->j", part, part)
        n = max(1, end - start)
        out[i, :SIZE], out[i, SIZE : 2 * SIZE], out[i, -1] = total / n, np.sqrt(np.maximum(square / n - (total / n) ** 2, 0)), np.log1p(end - start)
    return out


def _forward(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Trains on texts, given as word numbers, and their labels 0 and 1; without texts every score is a half."""
    vectors = word_vectors(texts)
    ends = np.cumsum([0, *map(len, texts)])
    x = features(np.concatenate([*texts, np.zeros(0, np.int32)]), ends, vectors)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(2 * SIZE + 1), np.ones(2 * SIZE + 1))
    x = (x - mean) / scale
    rng = np.random.default_rng(12)
    order = rng.permutation(len(x))
    aside, learn = order[: len(x) // 5], order[len(x) // 5 :]
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    moment, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    best = (np.inf, [w.copy() for w in weights])
    for step in range(1, 1501 if len(learn) else 1):
        batch = rng.choice(learn, 256)
        hidden, z = _forward(x[batch], weights)
        error = (_probability(z) - good[batch]) / len(batch)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [x[batch].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], np.array([error.sum()])]
        for k, slope in enumerate(slopes):
            moment[k] = 0.9 * moment[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            weights[k] -= 0.003 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        if step % 50 == 0 and len(aside):
            loss = _loss(_forward(x[aside], weights)[1], good[aside])
            if loss < best[0]:
                best = loss, [w.copy() for w in weights]
    weights = best[1]
    if not len(x):
        weights[2][:] = 0
    z = _forward(x[aside], weights)[1]
    temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(z / t, good[aside])) if len(aside) else 1.0
    return QualityModel(vectors, mean, scale, (weights[0], weights[1], weights[2], float(weights[3][0])), float(temperature))


def _loss(z: np.ndarray, good: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, z) - good * z)) if len(z) else 0.0


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Adds ``quality``, a probability from 0 to 1, replacing a column of that name.  Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(buckets: pa.Array) -> pa.Array:
        model, ends = QualityModel(**shared.value), buckets.offsets.to_numpy()
        x = (features(buckets.values.to_numpy(), ends, model.vectors) - model.mean) / model.scale
        return pa.array(_probability(_forward(x, model.layers)[1] / model.temperature), pa.float64())

    others = [c for c in docs.columns if c != "quality"]
    numbered = word_buckets(in_small_batches(docs).select(*others, F.col(text).alias("body of text")), "body of text")
    return numbered.select(*others, F.arrow_udf(score, "double")("buckets").alias("quality"))


def train_on_labels(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_ROWS) -> QualityModel:
    """Trains on about ``bound`` of the labelled documents that aren't held out."""
    rows = word_buckets(training_texts(docs, labels, "quality", bound)).select("buckets", "label").toArrow()
    buckets = rows.column("buckets").combine_chunks()
    ends, words = buckets.offsets.to_numpy(), buckets.values.to_numpy()
    return fit_quality([words[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], rows.column("label").to_numpy())


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a model trained on the labelled documents."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_on_labels(docs, table(spark, source_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))
