"""Readers for the source extract.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Tables are always read with their
declared schema so that projections and filters reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trasloco.sources.schemas import EXTRA_SCHEMAS, SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SCHEMAS[name] if name in SCHEMAS else EXTRA_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


class Source:
    """Lazy accessors for the tables of one source folder.

    Each property returns a fresh lazy DataFrame; nothing is read until an
    action runs, and Catalyst prunes the columns each plan needs.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def comunita(self) -> DataFrame:
        return self.table("comunita")

    @cached_property
    def ep_path(self) -> DataFrame:
        return self.table("ep_path")

    @cached_property
    def ep_unit(self) -> DataFrame:
        return self.table("ep_unit")

    @cached_property
    def ep_activity(self) -> DataFrame:
        return self.table("ep_activity")

    @cached_property
    def ep_subactivity(self) -> DataFrame:
        return self.table("ep_subactivity")

    @cached_property
    def persona(self) -> DataFrame:
        return self.table("persona")

    @cached_property
    def ruolo_persona_comunita(self) -> DataFrame:
        return self.table("ruolo_persona_comunita")

    @cached_property
    def ep_assignment(self) -> DataFrame:
        return self.table("ep_assignment")

    @cached_property
    def ep_stat(self) -> DataFrame:
        return self.table("ep_stat")

    @cached_property
    def orario(self) -> DataFrame:
        return self.table("orario")

    @cached_property
    def scorm_track(self) -> DataFrame:
        return self.table("scorm_track")

    @cached_property
    def qs_risposta(self) -> DataFrame:
        return self.table("qs_risposta")
