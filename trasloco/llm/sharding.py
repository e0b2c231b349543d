"""Places documents in shards through a lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns to claim their next free slot until the
table is full, so each gets an equal part, and adding or removing a shard moves
little else.  A document's id chooses the slot.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.texts import table

SLOTS = 65_537
SHARDS = 64


def slot_owners(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The place in ``shards`` of the shard that owns each slot; ``slots`` must be prime and no smaller than the list."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"{len(shards)} shards can't share {slots} slots")
    start = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [1 + zlib.crc32(f"step {name}".encode()) % (slots - 1) for name in shards]
    owner = np.full(slots, -1, np.int32)
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % slots
            owner[start[shard]] = shard
            free -= 1
    return owner


def assign_shards(docs: DataFrame, shards: list[str], doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Adds ``slot`` and ``shard`` to each row, replacing columns of these names.

    Rows without an id are spread by their text; rows that repeat an id share a
    shard.  The table has ``slots`` rows whatever the data, so it is broadcast."""
    owners = slot_owners(shards, slots)
    lookup = docs.sparkSession.createDataFrame([(slot, shards[owner]) for slot, owner in enumerate(owners.tolist())], "slot int, shard string")
    place = F.pmod(F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", place).join(F.broadcast(lookup), "slot").select(*(c for c in docs.columns if c not in ("slot", "shard")), "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], files: int = 8) -> None:
    """Writes the rows as Parquet, one folder for each shard with up to ``files`` files, so that large shards are written by several tasks."""
    placed = assign_shards(docs, shards)
    part = F.pmod(F.xxhash64(*docs.columns), F.lit(files))
    placed.repartition("shard", part).write.partitionBy("shard").mode("overwrite").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slot and shard of every document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, [f"shard-{i:05d}" for i in range(SHARDS)]).select("doc_id", "slot", "shard")
