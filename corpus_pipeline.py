"""Prepares a corpus of documents for training a language model.

run(spark, source_dir) takes the documents of a folder through all stages and
returns those that are kept, each with its token ids.  A stage is a function of
(spark, docs, source_dir); it works on all that the stage before it kept.  The
result of each stage is written as Parquet to the shared checkpoint folder and
read again, so a lost executor never sends the work back past the last stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm import contamination, near_duplicates, pieces, secrets, toxicity
from trasloco.llm.texts import table
from trasloco.operators.lineage import checkpoint_dir


OWN = " of the documents"


def _aside(docs: DataFrame, name: str) -> DataFrame:
    """Renames an extra column of the documents whose name a stage needs for itself."""
    return docs.withColumnRenamed(name, name + OWN)


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` under the names that they had before ``_aside``."""
    return [F.col(f"`{c}`").alias(c.removesuffix(OWN)) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, judged by a model trained on the labelled ones."""
    model = toxicity.train_on_labels(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    docs = _aside(docs, "toxicity")
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 of 100 five-word shingles."""
    docs = _aside(docs, "document_key")
    return near_duplicates.without_near_duplicates(docs).select(_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return contamination.without_contaminated(docs, table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens replaced by a mark and ``n_chars``, if there is one, brought up to date."""
    docs = _aside(docs, "secrets")
    masked = secrets.mask_secrets(docs, secrets.fit_character_models(secrets.labelled_samples(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(_columns(docs))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents with the ids of their ``pieces``, and ``restored``, whether these give the text back.

    Columns of these two names are replaced."""
    vocabulary = pieces.default_vocabulary()
    docs = _aside(docs.drop("pieces", "restored"), "decoded")
    both = pieces.decode_pieces(pieces.encode_texts(docs, vocabulary), vocabulary)
    return both.select(*_columns(docs), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that all stages keep, with their token ids."""
    docs = table(spark, source_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
