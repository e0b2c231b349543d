"""Repository files, transferred files, material folders and completion rules.

These jobs read tables that an extract may or may not carry (the repository
file table, the file-transfer log, the completion rules and the folder list of
the content server).  The ``build_*`` functions take them as DataFrames; the
``(spark, source_dir)`` wrappers read them from an extract that has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.functions.text import strip_ws
from trasloco.operators.dedup import keep_min
from trasloco.operators.numbering import row_index, running_total
from trasloco.sources.tables import Source

# Module code of repository-material content items.
MATERIAL_MODULE = "SRVMATER"
# Length of the folder prefix that the transfer report counts.
PATH_PREFIX_LEN = 20
# Tag given to courses whose material folder exists on the content server.
MATERIAL_TAG = 6


def build_file_materials(files: DataFrame) -> DataFrame:
    """Repository files with a lower-case GUID, plus each community's number of
    files and total size in bytes.

    The per-community totals are a grouped aggregate (partially aggregated
    before the shuffle) joined back on the community: the aggregate has one
    row per community, so Spark broadcasts it when its size allows, and AQE
    splits a community holding many files on the shuffle side otherwise."""
    f = files.select(
        "FLDS_id", "FLDS_CMNT_id", strip_ws("FLDS_nome").alias("FLDS_nome"),
        F.lower(strip_ws("FLDS_GUID")).alias("FLDS_GUID"), "FLDS_isFile", "FLDS_isSCORM",
        F.coalesce("FLDS_dimensione", F.lit(0).cast("long")).alias("FLDS_dimensione"))
    per_community = f.groupBy(F.col("FLDS_CMNT_id").alias("_cmnt")).agg(
        F.count(F.lit(1)).alias("community_files"),
        F.sum("FLDS_dimensione").alias("community_bytes"))
    return f.join(per_community, F.col("FLDS_CMNT_id").eqNullSafe(F.col("_cmnt")), "left").drop("_cmnt")


def file_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repository files per community with lower-case GUID and total size."""
    return build_file_materials(Source(spark, source_dir).table("file_disponibile"))


def build_file_transfer_paths(transfers: DataFrame, ep_subactivity: DataFrame,
                              prefix_len: int = PATH_PREFIX_LEN) -> DataFrame:
    """Transferred files of material items, one row per community and file name.

    A transfer belongs to every community that has a material item pointing at
    its file.  Among the rows of one (community, file name) the smallest
    transfer id, then the smallest item id, is kept.  ``prefix_rows`` counts
    the kept rows sharing the first ``prefix_len`` characters of the folder,
    the figure used to check where the files landed."""
    items = ep_subactivity.where(F.col("CodeModule") == MATERIAL_MODULE).select(
        F.col("Id").alias("IdItem"), "IdCommunity", "Name", F.col("IdObjectLong").alias("IdFile"))
    t = transfers.select(F.col("Id").alias("IdTransfer"), "IdFile", "FileUniqueID", "Path", "Filename")
    j = t.join(items, "IdFile", "inner")
    kept = keep_min(j, ["IdCommunity", "Filename"], [F.col("IdTransfer"), F.col("IdItem")],
                    ["IdTransfer", "IdFile", "IdItem", "Name", "FileUniqueID", "Path"])
    kept = kept.withColumn("path_prefix", F.substring("Path", 1, prefix_len))
    counts = kept.groupBy(F.col("path_prefix").alias("_prefix")).agg(F.count(F.lit(1)).alias("prefix_rows"))
    return kept.join(counts, F.col("path_prefix").eqNullSafe(F.col("_prefix")), "left").select(
        "IdCommunity", "Filename", "IdFile", "IdItem", "Name", "FileUniqueID", "Path", "path_prefix", "prefix_rows")


def file_transfer_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transferred files of material items with path-prefix counts."""
    s = Source(spark, source_dir)
    return build_file_transfer_paths(s.table("file_transfer"), s.ep_subactivity)


def build_course_tagging(created_courses: DataFrame, folders: DataFrame, tag_id: int = MATERIAL_TAG) -> DataFrame:
    """Created courses (``target_id`` set and not 0) that have a material
    folder named by their target id; each gets ``tag_id``.  A course with
    several folder rows is listed once (semi join)."""
    c = created_courses.where(F.col("target_id").isNotNull() & (F.col("target_id") != 0))
    f = folders.select(F.col("course_id").alias("target_id"))
    return c.join(f, "target_id", "left_semi").select(
        "target_id", "IdCommunity", "Id_Path", F.lit(tag_id).alias("tag_id"))


def build_dependency_edges(rules: DataFrame, migrated: DataFrame) -> DataFrame:
    """Completion rules whose two activities were both migrated, resolved to
    target module ids.

    ``migrated`` has one row per migrated content item: IdActivity, target_id
    (0 or null when not created) and module (the target module kind).  An
    activity is represented by its item with the smallest target id.  Each
    rule keeps its path and source ids and gains the target id and module of
    both ends; rules with an end that was not migrated are dropped."""
    m = migrated.where(F.col("target_id").isNotNull() & (F.col("target_id") != 0))
    first = keep_min(m, ["IdActivity"], [F.col("target_id"), F.col("module")], ["target_id", "module"])
    src = first.select(F.col("IdActivity").alias("IdSource"), F.col("target_id").alias("source_target_id"),
                       F.col("module").alias("source_module"))
    dst = first.select(F.col("IdActivity").alias("IdDestination"), F.col("target_id").alias("destination_target_id"),
                       F.col("module").alias("destination_module"))
    return rules.select("PathId", "IdSource", "IdDestination").join(src, "IdSource", "inner").join(
        dst, "IdDestination", "inner").select(
        "PathId", "IdSource", "IdDestination", "source_target_id", "source_module",
        "destination_target_id", "destination_module")


def dependency_edges(spark: SparkSession, source_dir: str, migrated: DataFrame) -> DataFrame:
    """Completion rules of the extract resolved against the migrated items."""
    return build_dependency_edges(Source(spark, source_dir).table("ep_rule_completion"), migrated)


def build_upload_batches(files: DataFrame, limit: int = 1_000_000_000) -> DataFrame:
    """Files in batches of at most ``limit`` bytes, or of one larger file, in order of community and id.

    The files are laid end to end and cut at every multiple of the limit; a file
    that lies across a cut gets a batch of its own.  So no batch depends on how
    the one before was filled, and there are at most twice as many as needed."""
    size = F.greatest(F.coalesce("FLDS_dimensione", F.lit(0)), F.lit(0)).cast("long")
    rows = running_total(files.where("FLDS_isFile").select("FLDS_id", "FLDS_CMNT_id", size.alias("bytes")), ["FLDS_CMNT_id", "FLDS_id"], "bytes")
    piece = F.expr(f"before div {limit}")
    rows = rows.withColumn("piece", piece).withColumn("across", F.col("before") + F.col("bytes") > (F.col("piece") + 1) * limit)
    batches = row_index(rows.select("piece", "across").distinct(), [], ["piece", "across"], "batch_id")
    return rows.join(batches, ["piece", "across"]).select("FLDS_id", "FLDS_CMNT_id", "bytes", "batch_id")


def upload_batches(spark: SparkSession, source_dir: str, limit: int = 1_000_000_000) -> DataFrame:
    """The repository files in numbered upload batches that stay below a number of bytes."""
    return build_upload_batches(Source(spark, source_dir).table("file_disponibile"), limit)
