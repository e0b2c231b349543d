"""Shows how filters of a corpus overlap, in every order in which they can run.

Each part of the corpus becomes a table of counts with one axis of length two
per filter: documents that pass it and documents that fail it.  Contracting the
table with (1, 0), (0, 1) or (1, 1) on each axis counts the documents that pass,
fail or may do either, so one pass over the texts answers all orders of filters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trasloco.llm.texts import table

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COPIES = "E"
PARTS_AT_ONCE = 500
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def text_failures(text: Column) -> dict[str, Column]:
    """When a text fails: under 200 words; under half of its words distinct; over 2% capitals; any of ``#$%&*|``."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_flags(docs: DataFrame, failures: Mapping[str, Column], part: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, part, cell, digest), one for each document.

    ``cell`` has a bit for each filter, the first one highest, set if it fails;
    the lowest bit is left for copies, which ``failure_counts`` finds by the
    digest of their texts.  Null texts count as empty."""
    bits = [F.coalesce(failure, F.lit(False)).cast("int") * (1 << place) for place, failure in enumerate(reversed(failures.values()), 1)]
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    return docs.select(F.col(doc_id).alias("doc_id"), part.alias("part"), sum(bits, F.lit(0)).alias("cell"), digest.alias("digest"))


def failure_counts(flags: DataFrame) -> DataFrame:
    """Rows (part, cell, documents, good, toxic): how many documents of a part fail the same filters.

    ``flags`` has the columns of ``failure_flags``, and ``good`` and ``toxic``,
    which are 0 or 1.  A text fails as a copy if a smaller id has it too, in
    whatever part.  Of rows that repeat an id and its text, one counts as the
    first; a row without an id comes after all others."""
    names = ["documents", "good", "toxic"]
    marked = flags.select("digest", "cell", "part", *(F.col(c).cast("long").alias(c) for c in names[1:]), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("place"))
    # copies within a part are summed in every task, so a text with very many copies stays a few rows
    texts = marked.groupBy("digest", "cell", "part").agg(
        F.min(F.struct("place", "part", "good", "toxic")).alias("first"), F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    place = F.struct("first.place", "first.part")
    texts = texts.withColumn("leads", place == F.min(place).over(Window.partitionBy("digest")))
    original = [F.when(F.col("leads"), n).otherwise(0).alias(name) for name, n in zip(names, (F.lit(1).cast("long"), F.col("first.good"), F.col("first.toxic")), strict=True)]
    split = texts.select("part", "cell", *names, F.struct(*original).alias("original"))
    cells = F.array(F.struct("cell", *(F.col("original")[name].alias(name) for name in names)),
                    F.struct((F.col("cell") + 1).alias("cell"), *((F.col(name) - F.col("original")[name]).alias(name) for name in names)))
    return split.select("part", F.inline(cells)).groupBy("part", "cell").agg(*(F.sum(name).alias(name) for name in names))


def contract(counts: np.ndarray, filters: str) -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """The orders with their steps, and for each of these the counts of every part.

    ``counts`` has the axes measure (documents, good, toxic), part, and one of length two per filter."""
    steps = [("".join(order), step) for order in permutations(filters) for step in range(len(filters))]
    axes = "abcdefgh"[: len(filters)]

    def select(before: tuple[int, int], here: tuple[int, int], after: tuple[int, int]) -> np.ndarray:
        """Counts by (step, measure, part), with these choices for the filters before, at and after the step."""
        picks = np.array([[(before, here, after)[(order.index(f) >= step) + (order.index(f) > step)] for f in filters] for order, step in steps])
        return np.einsum(f"mp{axes},{','.join('s' + a for a in axes)}->smp", counts, *picks.transpose(1, 0, 2), optimize="greedy")

    kept, removed = select(PASS, PASS, ALL), select(PASS, FAIL, ALL)
    at = np.array([filters.index(order[step]) for order, step in steps])
    all_orders = np.stack([removed[at == i, 0].sum(axis=0) for i in range(len(filters))])
    return steps, {
        "kept": kept[:, 0], "removed": removed[:, 0], "redundant": select(ALL, FAIL, ALL)[:, 0] - removed[:, 0],
        "unique_fails": select(PASS, FAIL, PASS)[:, 0], "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": all_orders[at]}


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from rows as ``failure_counts`` returns them.

    ``filters`` names the filters by a letter each.  ``kept`` documents are left
    after the step and ``removed`` ones go there, ``good_lost`` and
    ``toxic_lost`` among them; ``redundant`` ones fail its filter but went
    before; ``unique_fails`` fail no other filter.  ``shapley`` sums what the
    filter removes over all orders."""
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PARTS_AT_ONCE):
                parts, cells = batch.slice(at, PARTS_AT_ONCE).columns
                part = np.repeat(np.arange(len(parts)), np.diff(cells.offsets.to_numpy()))
                cell, *measures = (column.to_numpy() for column in cells.flatten().flatten())
                table = np.zeros((3, len(parts), 1 << len(filters)), np.int64)
                for measure, values in enumerate(measures):
                    table[measure, part, cell] = values
                steps, found = contract(table.reshape(3, len(parts), *[2] * len(filters)), filters)
                orders = [pa.array(np.repeat(column, len(parts))) for column in zip(*steps, strict=True)]
                names = pa.concat_arrays([parts] * len(steps))
                yield pa.RecordBatch.from_arrays([names, *orders, *(pa.array(found[c].ravel()) for c in COUNTS)], ["part", "filter_order", "step", *COUNTS])

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("cell", "documents", "good", "toxic")).alias("cells"))
    rows = cells.mapInArrow(audit, f"part string, filter_order string, step long, {', '.join(c + ' long' for c in COUNTS)}")
    return rows.withColumn("step", (F.col("step") + 1).cast("int"))


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How filters for length, repetition, capitals, symbols and copies overlap in each source, in all 120 orders."""
    docs = table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "source")
    marks = table(spark, source_dir, "labels").groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failures = text_failures(F.col("text"))
    flags = failure_flags(docs, failures, F.coalesce("source", F.lit(""))).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    return audit_orders(failure_counts(flags), "".join(failures) + COPIES)
