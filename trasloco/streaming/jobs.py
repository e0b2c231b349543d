"""Streaming and incremental jobs over the progress and tracking tables.

* ``scorm_status_stream``: latest lesson status per package track while
  tracking rows arrive in any order (late rows included).
* ``daily_completions_stream``: completed progress rows per path and start
  day, with late arrivals folded in.
* ``progress_latest_state``: latest state of each person and path item, loaded
  in batches that may come in any split and order.

Every batch is summed up on its own and written to a folder named by its number.
The result is one aggregation over all folders.  A batch that runs again, after
a failure or a restart, replaces its folder, so nothing counts twice; and since
no state has to expire, no row is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trasloco.functions.text import strip_ws
from trasloco.sources.handoff import scratch_folder
from trasloco.sources.schemas import SCHEMAS
from trasloco.sources.tables import read_table

DONE = 100
PROGRESS_KEY = ["IdPerson", "IdPath", "IdUnit", "IdActivity", "IdSubActivity"]
PROGRESS_VALUES = ["Id", "Completion", "StartDate", "Status", "Mark"]
Summary = Callable[[DataFrame], DataFrame]


def stream_source(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a source table as a stream of its Parquet files.

    The path is a glob on the table name so that a table stored as one file
    and a table stored as a folder of part files are both read; new files
    arriving in the folder become new micro-batches."""
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


def write_batch(rows: DataFrame, summarise: Summary, folder: str, batch_id: int) -> None:
    """Write the summary of one batch, in place of an earlier attempt at the same batch."""
    summarise(rows).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, summarise: Summary, folder: str, name: str) -> DataFrame:
    """The summaries of all batches of a source table; none if no batch has come yet."""
    nothing = summarise(spark.createDataFrame([], SCHEMAS[name]))
    # number -1 is an empty batch, so that there is always something to read
    nothing.write.mode("overwrite").parquet(f"{folder}/batch_id=-1")
    return spark.read.schema(nothing.schema).parquet(folder)


def start_stream(rows: DataFrame, summarise: Summary, work_dir: str, once: bool = True) -> StreamingQuery:
    """Start a stream, or resume it where its checkpoint says that it stopped.

    ``once`` stops it when everything that is there has been read."""
    writer = rows.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(
        lambda batch, batch_id: write_batch(batch, summarise, f"{work_dir}/table", batch_id))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def track_summary(tracks: DataFrame) -> DataFrame:
    """Per track: its newest row (by INSERT_DATE, then PK), number of rows, first and last date."""
    status = F.lower(strip_ws("CMI_LESSON_STATUS"))
    return tracks.groupBy("ICN_COCD_PK").agg(
        F.max(F.struct("INSERT_DATE", "PK", status.alias("status"))).alias("latest"), F.count(F.lit(1)).alias("rows"),
        F.min("INSERT_DATE").alias("first_seen"), F.max("INSERT_DATE").alias("last_seen"))


def scorm_status_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """Status of each track after all batches so far."""
    return read_batches(spark, track_summary, f"{work_dir}/table", "scorm_track").groupBy("ICN_COCD_PK").agg(
        F.max("latest")["status"].alias("status"), F.sum("rows").alias("rows"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def scorm_status_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the tracking-status stream over everything available, then return the current table."""
    folder = work_dir or scratch_folder(spark, "scorm_status")
    start_stream(stream_source(spark, source_dir, "scorm_track", max_files), track_summary, folder).awaitTermination()
    return scorm_status_table(spark, folder)


def completion_summary(progress: DataFrame) -> DataFrame:
    """Completed rows per path, day and person: people who come in several batches are told apart later."""
    done = progress.where(F.col("Completion") == DONE)
    return done.groupBy("IdPath", F.to_date("StartDate").alias("day"), "IdPerson").agg(F.count(F.lit(1)).alias("n"))


def daily_completions_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """Completions and distinct people per path and day after all batches so far."""
    people = read_batches(spark, completion_summary, f"{work_dir}/table", "ep_stat").groupBy("IdPath", "day", "IdPerson").agg(F.sum("n").alias("n"))
    return people.groupBy("IdPath", "day").agg(F.sum("n").alias("completions"), F.count("IdPerson").alias("people"))


def daily_completions_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the daily-completions stream over everything available, then return the result."""
    folder = work_dir or scratch_folder(spark, "daily_completions")
    start_stream(stream_source(spark, source_dir, "ep_stat", max_files), completion_summary, folder).awaitTermination()
    return daily_completions_table(spark, folder)


def progress_summary(rows: DataFrame) -> DataFrame:
    """Per key: the row with the highest Id, the highest completion and the number of rows."""
    return rows.groupBy(*PROGRESS_KEY).agg(
        F.max(F.struct(*PROGRESS_VALUES)).alias("latest"), F.max("Completion").alias("completion_max"), F.count(F.lit(1)).alias("rows_seen"))


def load_progress(rows: DataFrame, state_dir: str, batch_id: int) -> None:
    """Load one batch of progress rows; loading it again changes nothing."""
    write_batch(rows, progress_summary, state_dir, batch_id)


def progress_state_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """State of each key after all loaded batches."""
    state = read_batches(spark, progress_summary, state_dir, "ep_stat").groupBy(*PROGRESS_KEY).agg(
        F.max("latest").alias("latest"), F.max("completion_max").alias("completion_max"), F.sum("rows_seen").alias("rows_seen"))
    return state.select(*PROGRESS_KEY, *(F.col("latest")[c].alias(c) for c in PROGRESS_VALUES), "completion_max", "rows_seen")


def progress_latest_state(spark: SparkSession, source_dir: str, state_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Load the progress table as one batch and return the latest state of each person and path item."""
    folder = state_dir or scratch_folder(spark, "progress_state")
    load_progress(read_table(spark, source_dir, "ep_stat"), folder, batch_id)
    return progress_state_table(spark, folder)
