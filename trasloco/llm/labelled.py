"""Labelled documents for the trained classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trasloco.llm.texts import bounded_sample


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """Rows (text, label) of about ``bound`` labelled documents that aren't held out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = bounded_sample(known.select("doc_id", F.col(label).cast("int").alias("label")), F.col("doc_id"), bound)
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "label")
