"""Tells the language of texts with a recurrent network over bytes.

Two gated recurrent units read the bytes of a text, one forwards and one
backwards.  Their states at each byte give the probabilities of the languages
there, and a text's probabilities are the means over its bytes.  Texts are read
in short segments, so that many can be stepped through at once.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.labelled import held_out
from trasloco.llm.texts import bounded_sample, in_small_batches, table

UNITS = 8
SEGMENT = 64
SEGMENTS_AT_ONCE = 1024
TRAINING_ROWS = 2_000
STEPS, BATCH = 300, 192
UNKNOWN = "und"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LanguageModel:
    """For each direction the input table (byte to gates) and the recurrent weights; then the output layer."""

    languages: list[str]
    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray


def _read(segments: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction after each byte; ``segments`` has a row for each step.  ``keep`` gets what training needs."""
    halves = np.repeat(np.array([0.5, 1], np.float32), [2 * UNITS, UNITS])  # a sigmoid is half a tanh of half its argument
    inputs, recurrent = inputs * halves, recurrent * halves
    state = np.zeros((segments.shape[1], UNITS), np.float32)
    states = np.empty((*segments.shape, UNITS), np.float32)
    for step, byte in enumerate(segments):
        given, own = inputs.take(byte, axis=0), state @ recurrent
        gates = np.tanh(given[:, : 2 * UNITS] + own[:, : 2 * UNITS])
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        fresh = reset * own[:, 2 * UNITS :]
        fresh += given[:, 2 * UNITS :]
        np.tanh(fresh, out=fresh)
        if keep is not None:
            keep.append((state, update, reset, fresh, own[:, 2 * UNITS :]))
        after = np.subtract(fresh, state, out=states[step])
        after *= update
        after += state
        state = after
    return states


def _unread(segments: np.ndarray, recurrent: np.ndarray, kept: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the input table and of the recurrent weights, by going back through the steps."""
    on_inputs, on_recurrent = np.zeros((256, 3 * UNITS), np.float32), np.zeros_like(recurrent)
    on_gates = np.empty((*segments.shape, 3 * UNITS), np.float32)
    later = np.zeros_like(slopes[0])
    for step in range(len(segments) - 1, -1, -1):
        before, update, reset, fresh, own = kept[step]
        slope = slopes[step] + later
        on_fresh = slope * update * (1 - fresh**2)
        on_own = np.concatenate([slope * (fresh - before) * update * (1 - update), on_fresh * own * reset * (1 - reset), on_fresh * reset], axis=1)
        on_recurrent += before.T @ on_own
        later = slope * (1 - update) + on_own @ recurrent.T
        on_gates[step] = np.concatenate([on_own[:, : 2 * UNITS], on_fresh], axis=1)
    order = np.argsort(segments, axis=None, kind="stable")
    values, first = np.unique(segments.ravel()[order], return_index=True)
    on_inputs[values] = np.add.reduceat(on_gates.reshape(-1, 3 * UNITS)[order], first, axis=0)
    return on_inputs, on_recurrent


def _chances(segments: np.ndarray, model: LanguageModel, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Both directions' states, and the probability of each language at each byte."""
    ahead = _read(segments, model.inputs[0], model.recurrent[0], keep and keep[0])
    back = _read(segments[::-1], model.inputs[1], model.recurrent[1], keep and keep[1] if keep else None)[::-1]
    states = np.concatenate([ahead, back], axis=2)
    scores = states @ model.output + model.offset
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return states, scores / scores.sum(axis=2, keepdims=True)


def _segments(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of bytes for each segment of the texts, the number of bytes in it, and each text's number of segments."""
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    counts = np.array([max(1, -(-len(text) // SEGMENT)) for text in encoded])
    rows = np.frombuffer(b"".join(text.ljust(n * SEGMENT, b"\0") for text, n in zip(encoded, counts.tolist(), strict=True)), np.uint8).reshape(-1, SEGMENT)
    sizes = np.full(len(rows), SEGMENT)
    sizes[np.cumsum(counts) - 1] = [len(text) - (n - 1) * SEGMENT for text, n in zip(encoded, counts.tolist(), strict=True)]
    return rows, sizes, counts


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Trains on texts and their languages, by backpropagation through the steps of random segments."""
    names = sorted(set(languages))
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(names, [draw(256, 3 * UNITS), draw(256, 3 * UNITS)], [draw(UNITS, 3 * UNITS), draw(UNITS, 3 * UNITS)], draw(2 * UNITS, len(names)), np.zeros(len(names), np.float32))
    if len(names) < 2:
        return model
    rows, _, counts = _segments(texts)
    label = np.repeat([names.index(name) for name in languages], counts)
    # Segments are drawn so that each language is seen equally often.
    weight = 1 / np.bincount(label, minlength=len(names))[label]
    weights = [*model.inputs, *model.recurrent, model.output, model.offset]
    moment, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        chosen = rng.choice(len(rows), BATCH, p=weight / weight.sum())
        segments, keep = np.ascontiguousarray(rows[chosen].T), ([], [])
        states, error = _chances(segments, model, keep)
        error[:, np.arange(BATCH), label[chosen]] -= 1
        error *= (segments > 0)[:, :, None] / segments.size
        slopes = error @ model.output.T
        ahead = _unread(segments, model.recurrent[0], keep[0], slopes[:, :, :UNITS])
        back = _unread(segments[::-1], model.recurrent[1], keep[1], slopes[::-1, :, UNITS:])
        found = [ahead[0], back[0], ahead[1], back[1], np.tensordot(states, error, ([0, 1], [0, 1])), error.sum(axis=(0, 1))]
        for k, slope in enumerate(found):
            moment[k] = 0.9 * moment[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            weights[k] -= (0.02 * (1 - step / (STEPS + 1)) * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def language_chances(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Probability of each language for each text."""
    found, at = np.zeros((len(texts), len(model.languages))), 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto]) <= SEGMENT * SEGMENTS_AT_ONCE):
            size, upto = size + len(texts[upto]), upto + 1
        rows, sizes, counts = _segments(texts[at:upto])
        sums = np.zeros((len(rows), len(model.languages)))
        for start in range(0, len(rows), SEGMENTS_AT_ONCE):
            part = np.ascontiguousarray(rows[start : start + SEGMENTS_AT_ONCE].T)
            read = np.arange(SEGMENT)[:, None] < sizes[start : start + SEGMENTS_AT_ONCE]
            sums[start : start + SEGMENTS_AT_ONCE] = np.einsum("tsl,ts->sl", _chances(part, model)[1], read.astype(np.float32))
        first = np.cumsum(counts) - counts
        found[at:upto] = np.add.reduceat(sums, first, axis=0) / np.maximum(np.add.reduceat(sizes, first), 1)[:, None]
        at = upto
    return found


def detect_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``language`` (name, chance) to each row, replacing a column of that name.

    Texts that are null or have no letter get the name ``und`` and the chance
    0, and so do all texts if the model knows no language."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def detect(texts: pa.Array) -> pa.Array:
        model = LanguageModel(**shared.value)
        given = [t or "" for t in texts.to_pylist()]
        known = [i for i, t in enumerate(given) if model.languages and any(map(str.isalpha, t))]
        names, chances = np.full(len(given), UNKNOWN, object), np.zeros(len(given))
        if known:
            found = language_chances([given[i] for i in known], model)
            names[known], chances[known] = np.array(model.languages, object)[found.argmax(axis=1)], np.minimum(found.max(axis=1), 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances, pa.float64())], ["name", "chance"])

    return in_small_batches(docs).withColumn("language", F.arrow_udf(detect, "name string, chance double")(text))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the languages that other documents are marked with."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    aside = held_out(F.col("doc_id"), 4, 2)
    marked = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull() & ~aside)
    rows = bounded_sample(marked, F.col("doc_id"), TRAINING_ROWS).select("text", "lang").toPandas()
    found = detect_languages(docs.select("doc_id", "text"), fit_languages(rows["text"].tolist(), rows["lang"].tolist()))
    return found.select("doc_id", aside.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.chance").alias("score"))
