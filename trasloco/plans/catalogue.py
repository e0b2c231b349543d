"""Category and course tree of the target platform.

Communities that parent another community or own a learning path become
course categories.  Every learning path with sections becomes a course, and
every community with lesson-diary slots gets a diary course.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.functions.text import is_blank, short_name, strip_ws
from trasloco.operators.chains import chain_sums, preorder
from trasloco.operators.closure import ancestors
from trasloco.sources.tables import Source

DIARY_PREFIX = "Diario di lezione - "


def build_categories(comunita: DataFrame, ep_path: DataFrame) -> DataFrame:
    """Communities that parent another community or own a learning path."""
    c = comunita.select("CMNT_id", "CMNT_idPadre", "CMNT_nome")
    parents = (comunita.where(F.col("CMNT_idPadre") != F.col("CMNT_id"))
               .select(F.col("CMNT_idPadre").alias("CMNT_id")))
    owners = ep_path.select(F.col("IdCommunity").alias("CMNT_id"))
    qualified = parents.unionByName(owners).distinct()
    cats = c.join(qualified, "CMNT_id", "left_semi")
    names = c.select(F.col("CMNT_id").alias("_pid"), F.col("CMNT_nome").alias("_pname"))
    out = cats.join(names, cats["CMNT_idPadre"] == names["_pid"], "left")
    return out.select(
        F.col("CMNT_id").alias("idnumber"),
        F.col("CMNT_idPadre").alias("parent"),
        F.col("CMNT_nome").alias("name"),
        F.when(F.col("CMNT_idPadre") == 0, F.lit("0"))
        .otherwise(F.coalesce(F.col("_pname"), F.lit("0"))).alias("parent_name"),
    )


def community_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target course categories with their parent's name."""
    s = Source(spark, source_dir)
    return build_categories(s.comunita, s.ep_path)


def community_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of communities per organisation and community type."""
    c = Source(spark, source_dir).comunita
    return c.groupBy("CMNT_ORGN_id", "CMNT_TPCM_id").agg(F.count(F.lit(1)).alias("communities"))


def communities_with_several_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Communities owning more than one live learning path (each becomes its own course)."""
    p = Source(spark, source_dir).ep_path
    counts = p.where(~F.col("_Deleted")).groupBy("IdCommunity").agg(F.count(F.lit(1)).alias("paths"))
    return counts.where(F.col("paths") > 1)


def community_edges(comunita: DataFrame) -> DataFrame:
    """(node, parent) for communities whose parent is an existing community."""
    ids = comunita.select(F.col("CMNT_id").alias("parent"))
    e = comunita.where(F.col("CMNT_idPadre") != 0).select(
        F.col("CMNT_id").alias("node"), F.col("CMNT_idPadre").alias("parent"))
    return e.join(ids, "parent", "left_semi").select("node", "parent")


def community_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every community with each of its ancestors and the distance."""
    c = Source(spark, source_dir).comunita
    a = ancestors(community_edges(c))
    return a.select(F.col("node").alias("CMNT_id"), F.col("ancestor").alias("ancestor_id"),
                    F.col("distance").cast("int").alias("distance"))


def category_parents(categories: DataFrame) -> DataFrame:
    """(idnumber, name, parent_idnumber): the parent if that is a category, else 0."""
    ids = categories.select(F.col("idnumber").alias("_cid"))
    return categories.join(ids, categories["parent"] == ids["_cid"], "left").select(
        "idnumber", "name", F.when(F.col("_cid").isNotNull(), F.col("parent")).otherwise(F.lit(0)).cast("long")
        .alias("parent_idnumber"))


def build_category_plan(categories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Each category with its parent (when that is a category, else 0) and tree level."""
    cats = category_parents(categories)
    edges = cats.where(F.col("parent_idnumber") != 0).select(
        F.col("idnumber").alias("node"), F.col("parent_idnumber").alias("parent"))
    anc = ancestors(edges)
    roots = cats.where(F.col("parent_idnumber") == 0).select(F.col("idnumber").alias("ancestor"))
    # a chain that reaches a root stops there: level = distance to the root + 1
    to_root = anc.join(roots, "ancestor", "left_semi").select(
        F.col("node").alias("idnumber"), (F.col("distance") + 1).alias("_lvl"))
    out = cats.join(to_root, "idnumber", "left").withColumn(
        "level", F.when(F.col("parent_idnumber") == 0, F.lit(1)).otherwise(F.col("_lvl")).cast("int"))
    if existing is not None:
        out = out.join(existing.select(F.col("name").alias("_ename")), out["name"] == F.col("_ename"), "left_anti")
    return out.select("idnumber", "name", "parent_idnumber", "level")


def category_load_plan(spark: SparkSession, source_dir: str, existing: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Category creation order: parents before children (by level, then id)."""
    s = Source(spark, source_dir)
    if existing is not None and not isinstance(existing, DataFrame):
        existing = spark.createDataFrame([(n,) for n in existing], "name string")
    plan = build_category_plan(build_categories(s.comunita, s.ep_path), existing)
    return plan.orderBy(F.col("level").asc_nulls_last(), "idnumber")


def build_display_order(categories: DataFrame) -> DataFrame:
    """Place of each category in the tree as the target shows it, siblings by name and id.

    Categories whose parents form a loop, and all below them, go to the top level."""
    parents = category_parents(categories)
    links = parents.select(F.col("idnumber").alias("node"), F.when(F.col("parent_idnumber") != 0, F.col("parent_idnumber")).alias("next"))
    rooted = chain_sums(links, []).select(F.col("node").alias("idnumber"), F.lit(True).alias("rooted"))
    parent = F.when(F.col("rooted") & (F.col("parent_idnumber") != 0), F.col("parent_idnumber"))
    tree = parents.join(rooted, "idnumber", "left").select(F.col("idnumber").alias("node"), parent.alias("parent"), "name")
    return preorder(tree, ["name", "node"]).withColumnRenamed("node", "idnumber")


def category_display_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category tree in the order in which the target shows it, with the size of each branch."""
    s = Source(spark, source_dir)
    return build_display_order(build_categories(s.comunita, s.ep_path))


def build_courses(comunita: DataFrame, ep_path: DataFrame, ep_unit: DataFrame, orario: DataFrame) -> DataFrame:
    """Path courses (live paths with a live unit) and diary courses (communities with diary slots)."""
    comm = comunita.select("CMNT_id", "CMNT_idPadre", "CMNT_nome")
    live_units = ep_unit.where(~F.col("_Deleted")).select(F.col("IdPath").alias("Id"))
    paths = ep_path.where(~F.col("_Deleted")).join(live_units, "Id", "left_semi")
    pc = paths.join(comm, paths["IdCommunity"] == comm["CMNT_id"], "inner")
    pname = strip_ws("Name")
    path_courses = pc.select(
        F.col("IdCommunity"), F.col("Id").alias("Id_Path"),
        F.when(~is_blank(pname), pname).otherwise(strip_ws("CMNT_nome")).alias("name"),
        "CMNT_idPadre", F.lit(False).alias("is_diary"))
    diary_comm = orario.select(F.col("EVNT_CMNT_id").alias("CMNT_id")).distinct()
    dc = comm.join(diary_comm, "CMNT_id", "left_semi")
    diary_courses = dc.select(
        F.col("CMNT_id").alias("IdCommunity"), F.lit(0).cast("long").alias("Id_Path"),
        F.concat(F.lit(DIARY_PREFIX), strip_ws("CMNT_nome")).alias("name"),
        "CMNT_idPadre", F.lit(True).alias("is_diary"))
    courses = path_courses.unionByName(diary_courses)
    parent = comm.select(F.col("CMNT_id").alias("_par"), F.col("CMNT_nome").alias("category"))
    courses = courses.join(parent, courses["CMNT_idPadre"] == parent["_par"], "left")
    sn = F.when(F.col("is_diary"), short_name("name", "IdCommunity")).otherwise(
        short_name("name", "IdCommunity", "Id_Path"))
    return courses.select("IdCommunity", "Id_Path", "name", "category", sn.alias("shortname"), "is_diary")


def courses_of(s: Source) -> DataFrame:
    return build_courses(s.comunita, s.ep_path, s.ep_unit, s.orario)


def course_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target courses with unique short names."""
    return courses_of(Source(spark, source_dir))


# Reference SQL (DuckDB dialect) for the category and course queries.
COMMUNITY_CATEGORIES_SQL = r"""
WITH q AS (
  SELECT CMNT_idPadre AS id FROM comunita WHERE CMNT_idPadre <> CMNT_id
  UNION SELECT IdCommunity FROM ep_path
)
SELECT c.CMNT_id AS idnumber, c.CMNT_idPadre AS parent, c.CMNT_nome AS name,
  CASE WHEN c.CMNT_idPadre = 0 THEN '0' ELSE coalesce(p.CMNT_nome, '0') END AS parent_name
FROM comunita c LEFT JOIN comunita p ON p.CMNT_id = c.CMNT_idPadre
WHERE c.CMNT_id IN (SELECT id FROM q)
"""

COMMUNITY_TYPE_COUNTS_SQL = r"""
SELECT CMNT_ORGN_id, CMNT_TPCM_id, count(*) AS communities FROM comunita GROUP BY ALL
"""

COMMUNITIES_WITH_SEVERAL_PATHS_SQL = r"""
SELECT IdCommunity, count(*) AS paths FROM ep_path WHERE NOT _Deleted GROUP BY IdCommunity HAVING count(*) > 1
"""

COMMUNITY_ANCESTORS_SQL = r"""
WITH RECURSIVE chain(node, anc, dist, seen) AS (
  SELECT c.CMNT_id, c.CMNT_idPadre, 1, [c.CMNT_id]
  FROM comunita c JOIN comunita p ON p.CMNT_id = c.CMNT_idPadre
  WHERE c.CMNT_idPadre <> 0 AND c.CMNT_idPadre <> c.CMNT_id
  UNION ALL
  SELECT ch.node, p.CMNT_idPadre, ch.dist + 1, list_append(ch.seen, ch.anc)
  FROM chain ch JOIN comunita p ON p.CMNT_id = ch.anc
  JOIN comunita pp ON pp.CMNT_id = p.CMNT_idPadre
  WHERE p.CMNT_idPadre <> 0 AND NOT list_contains(list_append(ch.seen, ch.anc), p.CMNT_idPadre)
)
SELECT node AS CMNT_id, anc AS ancestor_id, CAST(min(dist) AS INTEGER) AS distance FROM chain GROUP BY ALL
"""

COURSE_CATALOGUE_SQL = r"""
WITH pc AS (
  SELECT p.IdCommunity, p.Id AS Id_Path,
    CASE WHEN regexp_replace(coalesce(p.Name, ''), '^\s+|\s+$', '', 'g') = ''
         THEN regexp_replace(c.CMNT_nome, '^\s+|\s+$', '', 'g')
         ELSE regexp_replace(p.Name, '^\s+|\s+$', '', 'g') END AS name,
    c.CMNT_idPadre AS par, false AS is_diary
  FROM ep_path p JOIN comunita c ON c.CMNT_id = p.IdCommunity
  WHERE NOT p._Deleted AND p.Id IN (SELECT IdPath FROM ep_unit WHERE NOT _Deleted)
), dc AS (
  SELECT c.CMNT_id AS IdCommunity, 0::BIGINT AS Id_Path,
    'Diario di lezione - ' || regexp_replace(c.CMNT_nome, '^\s+|\s+$', '', 'g') AS name,
    c.CMNT_idPadre AS par, true AS is_diary
  FROM comunita c WHERE c.CMNT_id IN (SELECT EVNT_CMNT_id FROM orario)
), allc AS (SELECT * FROM pc UNION ALL SELECT * FROM dc)
SELECT a.IdCommunity, a.Id_Path, a.name, p.CMNT_nome AS category,
  array_to_string(list_transform(string_split(a.name, ' ')[1:4],
      lambda x: regexp_replace(x[1:3], '[^\p{L}\p{N}]+', '_', 'g')), '_')
    || '_' || a.IdCommunity::VARCHAR || CASE WHEN a.is_diary THEN '' ELSE '_' || a.Id_Path::VARCHAR END AS shortname,
  a.is_diary
FROM allc a LEFT JOIN comunita p ON p.CMNT_id = a.par
"""


def build_cohort_plan(cohorts: DataFrame, courses: DataFrame) -> DataFrame:
    """Cohorts to create on the target with their member courses: each cohort
    row (idnumber, name, IdCommunity) takes every course of its community."""
    c = cohorts.select(F.col("idnumber").alias("cohort_idnumber"), F.col("name").alias("cohort_name"),
                       "IdCommunity").distinct()
    return c.join(courses.select("IdCommunity", "Id_Path", "shortname"), "IdCommunity", "inner").select(
        "cohort_idnumber", "cohort_name", "IdCommunity", "Id_Path", "shortname")


def cohort_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohorts of an extract that carries the cohort list, with their member courses."""
    s = Source(spark, source_dir)
    return build_cohort_plan(s.table("cohorts"), courses_of(s))


CATEGORY_LOAD_PLAN_SQL = r"""
WITH RECURSIVE cats AS (""" + COMMUNITY_CATEGORIES_SQL + r"""),
c2 AS (
  SELECT idnumber, name, CASE WHEN parent IN (SELECT idnumber FROM cats) THEN parent ELSE 0 END AS pid FROM cats
),
walk(start, cur, steps, seen) AS (
  SELECT idnumber, pid, 1, [idnumber] FROM c2 WHERE pid <> 0 AND pid <> idnumber
  UNION ALL
  SELECT w.start, c.pid, w.steps + 1, list_append(w.seen, w.cur) FROM walk w JOIN c2 c ON c.idnumber = w.cur
  WHERE c.pid <> 0 AND NOT list_contains(list_append(w.seen, w.cur), c.pid)
)
SELECT c2.idnumber, c2.name, c2.pid AS parent_idnumber,
  CAST(CASE WHEN c2.pid = 0 THEN 1 ELSE (
    SELECT min(w.steps) + 1 FROM walk w JOIN c2 r ON r.idnumber = w.cur AND r.pid = 0 WHERE w.start = c2.idnumber) END
  AS INTEGER) AS level
FROM c2
"""
