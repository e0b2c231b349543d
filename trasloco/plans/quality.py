"""Source checks before migration: ingest with declared schemas, quarantine
of invalid rows, and referential integrity between the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.sources.handoff import scratch_folder
from trasloco.sources.schemas import PROMISES, SCHEMAS, SOURCE_TABLES
from trasloco.sources.tables import Source, read_table

# (table, column) -> (target table, target column) references checked before migration.
REFERENCES = [
    ("comunita", "CMNT_idPadre", "comunita", "CMNT_id"),
    ("ep_path", "IdCommunity", "comunita", "CMNT_id"),
    ("ep_unit", "IdPath", "ep_path", "Id"),
    ("ep_activity", "IdUnit", "ep_unit", "Id"),
    ("ep_subactivity", "IdActivity", "ep_activity", "Id"),
    ("ep_stat", "IdPerson", "persona", "PRSN_id"),
    ("ep_stat", "IdPath", "ep_path", "Id"),
    ("ep_stat", "IdSubActivity", "ep_subactivity", "Id"),
    ("ruolo_persona_comunita", "RLPC_PRSN_id", "persona", "PRSN_id"),
    ("ruolo_persona_comunita", "RLPC_CMNT_id", "comunita", "CMNT_id"),
    ("ep_assignment", "IdPath", "ep_path", "Id"),
    ("orario", "EVNT_CMNT_id", "comunita", "CMNT_id"),
]


def _checked_rows(child: DataFrame, column: str) -> DataFrame:
    c = F.col(column)
    return child.where(c.isNotNull() & (c != 0))


def _target_ids(target: DataFrame, column: str) -> DataFrame:
    return target.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()


def build_referential_check(s: Source) -> DataFrame:
    parts = []
    for table, column, target, tcol in REFERENCES:
        # rows are counted per value first, so a hot value is one row in the join
        rows = _checked_rows(s.table(table), column).groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        ids = _target_ids(s.table(target), tcol).withColumn("_hit", F.lit(True))
        j = rows.join(ids, rows["_v"] == ids["_ref"], "left")
        parts.append(j.select(F.lit(f"{table}.{column}").alias("reference"), "_n", "_hit"))
    # a reference without rows still has its row
    parts.append(s.spark.createDataFrame([(f"{table}.{column}", 0, True) for table, column, _, _ in REFERENCES], "reference string, _n long, _hit boolean"))
    # one grouped aggregation over all references, partially aggregated in every task
    return reduce(DataFrame.unionByName, parts).groupBy("reference").agg(
        F.sum("_n").alias("checked"), F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("missing"))


def referential_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between source tables: rows checked and rows pointing to no row."""
    return build_referential_check(Source(spark, source_dir))


def quarantine_missing_references(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Write the rows whose reference points to no row to ``out_dir/<table>.<column>``
    (overwritten on every run, so a rerun does not duplicate them)."""
    s = Source(spark, source_dir)
    for table, column, target, tcol in REFERENCES:
        rows = _checked_rows(s.table(table), column)
        ids = _target_ids(s.table(target), tcol)
        bad = rows.join(ids, rows[column] == ids["_ref"], "left_anti").withColumn(
            "reference", F.lit(f"{table}.{column}"))
        bad.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{table}.{column}")


def flag_rows(df: DataFrame, table: str) -> DataFrame:
    """Add ``reason``: why a row is invalid (null or repeated first column, or a
    promised column left null); null for valid rows."""
    promise = PROMISES[table]
    key = df.columns[0]
    reasons: list[Column] = [F.when(F.col(key).isNull(), F.lit(f"{key} is null"))]
    if promise["unique"]:
        counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        df = df.join(counts, df[key] == counts["_k"], "left").drop("_k")
        reasons.append(F.when(F.col("_copies") > 1, F.lit(f"{key} repeated")))
    for c in promise["filled"]:
        if c != key:
            reasons.append(F.when(F.col(c).isNull(), F.lit(f"{c} is null")))
    reason = F.concat_ws("; ", *reasons)
    out = df.withColumn("reason", F.when(reason != F.lit(""), reason))
    return out.drop("_copies") if promise["unique"] else out


def _ingest_counts(rows: DataFrame) -> DataFrame:
    """Counts of (table, bad) rows, with a row for each source table, also for empty ones."""
    names = rows.sparkSession.createDataFrame([(t,) for t in SOURCE_TABLES], "table string").withColumn("bad", F.lit(None).cast("boolean"))
    return rows.unionByName(names).groupBy("table").agg(
        F.count("bad").alias("rows_read"), F.count_if(~F.col("bad")).alias("rows_kept"), F.count_if("bad").alias("rows_bad"))


def ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept and bad per source table (no files written)."""
    parts = [flag_rows(read_table(spark, source_dir, t), t).select(F.lit(t).alias("table"), F.col("reason").isNotNull().alias("bad"))
             for t in SOURCE_TABLES]
    return _ingest_counts(reduce(DataFrame.unionByName, parts))


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Read every source table with its declared schema, write it to
    ``out_dir/<table>`` with valid rows in the folder ``state=kept`` and
    invalid ones, with their reason, in ``state=quarantine``; report counts
    read back from the output.  Each table folder is overwritten, so a rerun
    after a stop does not duplicate rows."""
    parts = []
    for t in SOURCE_TABLES:
        path = f"{out_dir.rstrip('/')}/{t}"
        state = F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("quarantine"))
        flag_rows(read_table(spark, source_dir, t), t).withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(path)
        written = spark.read.schema("state string").parquet(path)  # an empty table leaves no files to read a schema from
        parts.append(written.select(F.lit(t).alias("table"), (F.col("state") == "quarantine").alias("bad")))
    return _ingest_counts(reduce(DataFrame.unionByName, parts))


def source_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: ingest every source table, quarantine invalid rows, report counts.
    Without ``out_dir`` the tables go to a new folder below the checkpoint folder."""
    return run_ingest(spark, source_dir, out_dir or scratch_folder(spark, "ingest"))


# Reference SQL (DuckDB dialect) for the checks, built from the same lists.
REFERENTIAL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS reference, count(*) AS checked, "
    f"count(*) FILTER (WHERE {c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL)) AS missing "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} <> 0"
    for t, c, tt, tc in REFERENCES
)


def _ingest_sql(table: str) -> str:
    key = SCHEMAS[table].fieldNames()[0]
    promise = PROMISES[table]
    bad = [f"{key} IS NULL"] + [f"{c} IS NULL" for c in promise["filled"] if c != key]
    if promise["unique"]:
        bad.append(f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)")
    cond = " OR ".join(bad)
    return (f"SELECT '{table}' AS \"table\", count(*) AS rows_read, count(*) FILTER (WHERE NOT ({cond})) AS rows_kept, "
            f"count(*) FILTER (WHERE {cond}) AS rows_bad FROM {table}")


SOURCE_INGEST_SQL = "\nUNION ALL\n".join(_ingest_sql(t) for t in SOURCE_TABLES)
