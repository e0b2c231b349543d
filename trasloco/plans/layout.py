"""Course layout: sections, subsections, modules and their placement.

Units of a path become course sections; activities without live content
become subsections; live content items become modules.  Sections and
subsections get running slot numbers per path and each module is placed on
the header that precedes it (an as-of lookup within the unit).  Section texts
have their embedded links routed: wiki links are dropped, questionnaire and
module links become the questionnaires and files the section carries, and a
diary link brings every file of the community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trasloco.functions.html import (
    anchor_hrefs,
    decode_basic_entities,
    remove_routed_links,
    routed_links,
    section_title,
    url_param,
)
from trasloco.functions.text import is_blank, quote_fix, strip_ws
from trasloco.operators.dedup import keep_min
from trasloco.operators.numbering import row_index
from trasloco.sources.tables import Source

NAME_CUT = 100


def build_sections(ep_unit: DataFrame) -> DataFrame:
    """Live units with a usable name (taken from the description's title when blank)."""
    u = ep_unit.where(~F.col("_Deleted"))
    name = strip_ws("Name")
    name = F.when(~is_blank(name), name).otherwise(section_title("Description"))
    u = u.select("Id", "IdCommunity", "IdPath", "DisplayOrder",
                 F.substring(quote_fix(name), 1, NAME_CUT).alias("Name"),
                 quote_fix("Description").alias("Description"))
    u = u.where(~is_blank("Name") & ~is_blank("Description"))
    return u.select("Id", "IdCommunity", "IdPath", "Name", "Description", "DisplayOrder")


def path_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course sections from the units of learning paths."""
    return build_sections(Source(spark, source_dir).ep_unit)


def build_subsections(ep_unit: DataFrame, ep_activity: DataFrame, ep_subactivity: DataFrame) -> DataFrame:
    """Live activities of live units with no live content item and a non-blank description."""
    units = ep_unit.where(~F.col("_Deleted")).select(F.col("Id").alias("IdUnit"))
    with_items = ep_subactivity.where(~F.col("_Deleted")).select(F.col("IdActivity").alias("Id"))
    a = (ep_activity.where(~F.col("_Deleted"))
         .join(units, "IdUnit", "left_semi")
         .join(with_items, "Id", "left_anti")
         .where(~is_blank("Description")))
    return a.select("Id", F.col("IdUnit").alias("Id_section"), "IdCommunity", "IdPath",
                    quote_fix(section_title("Description")).alias("Name"), "DisplayOrder")


def path_subsections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subsections: activities without content items, titled from their description."""
    s = Source(spark, source_dir)
    return build_subsections(s.ep_unit, s.ep_activity, s.ep_subactivity)


def build_modules(ep_activity: DataFrame, ep_subactivity: DataFrame) -> DataFrame:
    """Live content items of live activities, with the activity's duration
    split into hour and minute seconds."""
    act = ep_activity.where(~F.col("_Deleted")).select(
        F.col("Id").alias("_aid"), F.col("Weight").alias("_w"), F.col("DisplayOrder").alias("ActivityOrder"))
    items = ep_subactivity.where(~F.col("_Deleted"))
    j = items.join(act, items["IdActivity"] == act["_aid"], "inner")
    w = F.col("_w")
    hours = F.when(w >= 60, F.floor(w / 60) * 3600).otherwise(F.lit(0)).cast("int")
    minutes = (F.pmod(w, F.lit(60)) * 60).cast("int")
    return j.select(
        "Id", "IdActivity", "IdUnit", "IdPath", "IdCommunity", "Name",
        F.coalesce("Description", "Name").alias("Description"),
        hours.alias("hours_seconds"), minutes.alias("minutes_seconds"),
        "DisplayOrder", "ActivityOrder", "ContentType", "IdObjectLong", "IdModule", "CodeModule",
    )


def path_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course modules with their duration split into hour and minute seconds."""
    s = Source(spark, source_dir)
    return build_modules(s.ep_activity, s.ep_subactivity)


def previous_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each live unit's predecessor in its path (by DisplayOrder, Id)."""
    u = Source(spark, source_dir).ep_unit.where(~F.col("_Deleted"))
    w = Window.partitionBy("IdPath").orderBy("DisplayOrder", "Id")
    return u.select(
        "Id", "IdPath", "DisplayOrder",
        F.lag("Id").over(w).alias("prev_id"),
        F.lag("DisplayOrder").over(w).alias("prev_order"),
        F.lead("Id").over(w).isNull().alias("is_last"),
    )


def build_headers(sections: DataFrame, subsections: DataFrame) -> DataFrame:
    """Slot headers per path: each section followed by its subsections, numbered 1, 2, ..."""
    sec = sections.select(
        "IdPath", F.col("Id").alias("IdUnit"), F.col("DisplayOrder").alias("_so"), F.col("Id").alias("_sid"),
        F.lit(False).alias("is_subsection"), F.lit(None).cast("int").alias("sub_order"),
        F.lit(None).cast("long").alias("_subid"), F.col("Id").alias("header_id"))
    sec_keys = sections.select(F.col("Id").alias("IdUnit"), F.col("IdPath"), F.col("DisplayOrder").alias("_so"))
    sub = subsections.select(F.col("Id_section").alias("IdUnit"), F.col("DisplayOrder").alias("sub_order"),
                             F.col("Id").alias("_subid"))
    sub = sub.join(sec_keys, "IdUnit", "inner").select(
        "IdPath", "IdUnit", "_so", F.col("IdUnit").alias("_sid"), F.lit(True).alias("is_subsection"),
        "sub_order", "_subid", F.col("_subid").alias("header_id"))
    headers = sec.unionByName(sub)
    w = Window.partitionBy("IdPath").orderBy("_so", "_sid", "is_subsection", "sub_order", "_subid")
    return headers.withColumn("slot", F.row_number().over(w).cast("int"))


def build_placement(sections: DataFrame, subsections: DataFrame, modules: DataFrame) -> DataFrame:
    """Each module of a section goes to the last subsection of its unit whose
    order is below the module's activity order, else to the section itself.

    This is an as-of lookup.  The headers of each unit (its section slot and
    its subsections, which become the sections of the target course) are
    gathered into one row per unit and joined to the items on the unit id; each
    item then picks its subsection from that short array.  No (item,
    subsection) pairs are emitted, and the items themselves are never grouped,
    so a unit with many items is spread over as many tasks as its rows."""
    headers = build_headers(sections, subsections)
    items = modules.join(sections.select(F.col("Id").alias("IdUnit")), "IdUnit", "left_semi").select(
        "IdPath", "Id", "IdUnit", "ActivityOrder")
    per_unit = headers.groupBy(F.col("IdUnit").alias("_u")).agg(
        F.max(F.when(~F.col("is_subsection"), F.col("slot"))).alias("_sslot"),
        F.collect_list(F.when(F.col("is_subsection"), F.struct(
            "sub_order", "_subid", F.col("slot").alias("_slot"), F.col("header_id").alias("_hid")))).alias("_subs"))
    placed = items.join(per_unit, items["IdUnit"] == per_unit["_u"], "left")
    best = F.array_max(F.filter("_subs", lambda h: h["sub_order"] < F.col("ActivityOrder")))
    placed = placed.withColumn("_best", best)
    return placed.select(
        "IdPath", "Id", "IdUnit",
        F.coalesce(F.col("_best._slot"), F.col("_sslot")).alias("slot"),
        F.coalesce(F.col("_best._hid"), F.col("IdUnit")).alias("header_id"),
        F.col("_best").isNotNull().alias("is_subsection"),
    )


def section_slot_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every content item of a path course on a numbered course section."""
    s = Source(spark, source_dir)
    sections = build_sections(s.ep_unit)
    subsections = build_subsections(s.ep_unit, s.ep_activity, s.ep_subactivity)
    modules = build_modules(s.ep_activity, s.ep_subactivity)
    return build_placement(sections, subsections, modules)


def slot_counts(sections: DataFrame, subsections: DataFrame) -> DataFrame:
    """Number of slots (sections plus their subsections) per path."""
    return build_headers(sections, subsections).groupBy("IdPath").agg(F.count(F.lit(1)).alias("slots"))


def build_file_links(ep_subactivity: DataFrame) -> DataFrame:
    """Repository file links in item descriptions and link fields."""
    desc = ep_subactivity.select("Id", F.posexplode(anchor_hrefs("Description")).alias("_p", "href")).select(
        "Id", F.lit("description").alias("source"), (F.col("_p") + 1).cast("int").alias("position"), "href")
    link = ep_subactivity.where(F.col("Link").isNotNull()).select(
        "Id", F.lit("link").alias("source"), F.lit(0).alias("position"),
        decode_basic_entities("Link").alias("href"))
    links = desc.unionByName(link)
    out = links.select(
        "Id", "source", "position",
        url_param("href", "idFile").try_cast("long").alias("idFile"),
        url_param("href", "idCommunity").try_cast("long").alias("idCommunity"))
    return out.where(F.col("idFile").isNotNull())


def description_file_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repository file links inside item descriptions and link fields, resolved to file ids."""
    return build_file_links(Source(spark, source_dir).ep_subactivity)


def quizzes_in_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questionnaires used inside learning paths (module 30 items)."""
    sub = Source(spark, source_dir).ep_subactivity.where(F.col("IdModule") == 30)
    return sub.groupBy("IdObjectLong").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(~F.col("_Deleted"), 1)).alias("live_items"),
        F.countDistinct("IdPath").alias("paths"),
    )


def build_module_routing(modules: DataFrame, qs_risposta: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Target module kind of each live content item.

    Material items become packages when their repository file is a content
    package (``files``: FLDS_id, FLDS_isSCORM), else resources; without a file
    table every material item is a resource.  Questionnaire items become a
    quiz (type 5 with questions), a random quiz (type 7) or a survey (type 0
    with questions); other items and questionnaires without questions get no
    module (kind null)."""
    q = qs_risposta.groupBy("RSQS_QSTN_Id").agg(
        F.max("QSTN_Tipo").alias("_tipo"), F.countDistinct("DMND_Id").alias("_questions"))
    j = modules.join(q, modules["IdObjectLong"] == q["RSQS_QSTN_Id"], "left")
    if files is not None:
        pkg = files.groupBy(F.col("FLDS_id").alias("_fid")).agg(
            F.max(F.coalesce(F.col("FLDS_isSCORM"), F.lit(False))).alias("_pkg"))
        j = j.join(pkg, j["IdObjectLong"] == pkg["_fid"], "left")
        is_pkg = F.coalesce(F.col("_pkg"), F.lit(False))
    else:
        is_pkg = F.lit(False)
    is_q = F.col("CodeModule") == "SRVQUST"
    is_mat = F.col("CodeModule") == "SRVMATER"
    kind = (
        F.when(is_mat & is_pkg, F.lit("package"))
        .when(is_mat, F.lit("resource"))
        .when(is_q & (F.col("_tipo") == 5) & (F.col("_questions") > 0), F.lit("quiz"))
        .when(is_q & (F.col("_tipo") == 7), F.lit("random_quiz"))
        .when(is_q & (F.col("_tipo") == 0) & (F.col("_questions") > 0), F.lit("survey"))
    )
    return j.select("Id", "IdPath", "IdCommunity", "CodeModule", "IdObjectLong",
                    F.col("_tipo").alias("QSTN_Tipo"), kind.alias("kind"))


def module_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide the target module kind of each content item."""
    s = Source(spark, source_dir)
    return build_module_routing(build_modules(s.ep_activity, s.ep_subactivity), s.qs_risposta)


def summary_parts(df: DataFrame, text_col: str) -> DataFrame:
    """Route the links of ``text_col``: add ``summary`` (the text without its
    routed links, double quotes made single), ``files`` (distinct module file
    ids, in order), ``questionnaires`` (distinct questionnaire id tokens) and
    ``all_files`` (a diary link, standing for every file of the community)."""
    links = routed_links(text_col)
    module_ids = F.transform(F.filter(links, lambda r: r["kind"] == F.lit("module")), lambda r: r["value"])
    q_tokens = F.transform(F.filter(links, lambda r: r["kind"] == F.lit("questionnaire")), lambda r: r["value"])
    return df.select(
        "*",
        quote_fix(remove_routed_links(text_col)).alias("summary"),
        F.array_distinct(F.filter(F.transform(module_ids, lambda v: v.try_cast("long")),
                                  lambda v: v.isNotNull() & (v != 0))).alias("files"),
        F.array_distinct(F.filter(q_tokens, lambda v: v != F.lit(""))).alias("questionnaires"),
        F.exists(links, lambda r: r["kind"] == F.lit("diary")).alias("all_files"))


def build_section_summaries(sections: DataFrame, subsections: DataFrame, ep_activity: DataFrame,
                            orario: DataFrame) -> DataFrame:
    """Summary text and embedded links of every target course section: path
    sections (units), subsections (activities without items) and lesson-diary
    slots.  ``kind`` tells them apart; diary slots have IdPath 0."""
    sec = sections.select(F.lit("section").alias("kind"), "Id", "IdCommunity", "IdPath",
                          F.col("Description").alias("_text"))
    desc = ep_activity.select("Id", F.col("Description").alias("_text"))
    sub = subsections.select("Id", "IdCommunity", "IdPath").join(desc, "Id", "inner").select(
        F.lit("subsection").alias("kind"), "Id", "IdCommunity", "IdPath", "_text")
    diary = orario.select(F.lit("diary").alias("kind"), F.col("ORRI_id").alias("Id"),
                          F.col("EVNT_CMNT_id").alias("IdCommunity"), F.lit(0).cast("long").alias("IdPath"),
                          F.col("PREV_ProgrammaSvolto").alias("_text"))
    return summary_parts(sec.unionByName(sub).unionByName(diary), "_text").drop("_text")


def section_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Section summaries with their embedded links routed and removed."""
    s = Source(spark, source_dir)
    return build_section_summaries(build_sections(s.ep_unit), build_subsections(s.ep_unit, s.ep_activity, s.ep_subactivity),
                                   s.ep_activity, s.orario)


def section_slots(sections: DataFrame, subsections: DataFrame, orario: DataFrame) -> DataFrame:
    """(kind, Id, slot): the target section slot of every section text, path
    sections and subsections by their running slot in the path, diary slots
    by their time order in the community (as ``lesson_diary`` numbers them).
    A repeated id keeps its first slot."""
    h = build_headers(sections, subsections).select(
        F.when(F.col("is_subsection"), F.lit("subsection")).otherwise(F.lit("section")).alias("kind"),
        F.col("header_id").alias("Id"), "slot")
    d = row_index(orario.select("ORRI_id", "EVNT_CMNT_id", "ORRI_EVNT_id", "ORRI_inizio"), ["EVNT_CMNT_id"],
                  ["ORRI_inizio", "ORRI_EVNT_id", "ORRI_id"], "number")
    d = d.select(F.lit("diary").alias("kind"), F.col("ORRI_id").alias("Id"), (F.col("number") + 1).cast("int").alias("slot"))
    return keep_min(h.unionByName(d), ["kind", "Id"], [F.col("slot")], ["slot"])


def build_embedded_materials(summaries: DataFrame, files: DataFrame, slots: DataFrame | None = None) -> DataFrame:
    """Files to create as modules in each section: the file ids its summary
    links to, and every file of the community when it links to the diary;
    with ``slots`` (kind, Id, slot), the target section slot they go to, so a
    section's own files stay on its slot even when subsections follow it.

    The "file id or every file of the community" match is a disjunction; it
    runs as two equi-joins (on the file id, and on the community for diary
    links) whose union is made distinct, never as a join on an OR condition."""
    f = files.select(F.col("FLDS_id").alias("file_id"), F.col("FLDS_CMNT_id").alias("IdCommunity"))
    keys = ["kind", "Id", "IdCommunity"]
    by_id = summaries.select(*keys, F.explode("files").alias("file_id")).join(
        f.select("file_id"), "file_id", "left_semi").withColumn("via", F.lit("link"))
    by_community = summaries.where(F.col("all_files")).select(*keys).join(f, "IdCommunity", "inner").withColumn(
        "via", F.lit("diary"))
    both = by_id.select(*keys, "file_id", "via").unionByName(by_community.select(*keys, "file_id", "via"))
    out = keep_min(both, [*keys, "file_id"], [F.col("via")], ["via"])
    if slots is not None:
        out = out.join(slots.select("kind", "Id", "slot"), ["kind", "Id"], "left")
    return out


# Reference SQL (DuckDB dialect).  The HTML in the source uses plain tags
# and '&amp;' only, which regular expressions can state exactly.
_TITLE_SQL = r"""
regexp_replace(coalesce(
  list_filter(regexp_extract_all({c}, '<strong[^>]*>(.*?)</strong>', 1),
              lambda x: regexp_replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&amp;', '&'), '\s', '', 'g') <> '')[1]
    .regexp_replace('<[^>]*>', '', 'g').replace('&amp;', '&')[1:100],
  replace(regexp_replace({c}, '<[^>]*>', '', 'g'), '&amp;', '&')[1:100] || '...'), '^\s+|\s+$', '', 'g')
"""

PATH_SECTIONS_SQL = r"""
WITH u AS (
  SELECT Id, IdCommunity, IdPath, DisplayOrder,
    replace(CASE WHEN regexp_replace(coalesce(Name, ''), '^\s+|\s+$', '', 'g') = '' THEN """ + _TITLE_SQL.format(c="Description") + r"""
         ELSE regexp_replace(Name, '^\s+|\s+$', '', 'g') END, '"', '''')[1:100] AS Name,
    replace(Description, '"', '''') AS Description
  FROM ep_unit WHERE NOT _Deleted
)
SELECT Id, IdCommunity, IdPath, Name, Description, DisplayOrder FROM u
WHERE regexp_replace(coalesce(Name, ''), '\s', '', 'g') <> '' AND regexp_replace(coalesce(Description, ''), '\s', '', 'g') <> ''
"""

PATH_SUBSECTIONS_SQL = r"""
SELECT a.Id, a.IdUnit AS Id_section, a.IdCommunity, a.IdPath,
  replace(""" + _TITLE_SQL.format(c="a.Description") + r""", '"', '''') AS Name, a.DisplayOrder
FROM ep_activity a
WHERE NOT a._Deleted AND a.IdUnit IN (SELECT Id FROM ep_unit WHERE NOT _Deleted)
  AND a.Id NOT IN (SELECT IdActivity FROM ep_subactivity WHERE NOT _Deleted)
  AND regexp_replace(coalesce(a.Description, ''), '\s', '', 'g') <> ''
"""

PATH_ACTIVITIES_SQL = r"""
SELECT s.Id, s.IdActivity, s.IdUnit, s.IdPath, s.IdCommunity, s.Name, coalesce(s.Description, s.Name) AS Description,
  CAST(CASE WHEN a.Weight >= 60 THEN floor(a.Weight / 60) * 3600 ELSE 0 END AS INTEGER) AS hours_seconds,
  CAST((((a.Weight % 60) + 60) % 60) * 60 AS INTEGER) AS minutes_seconds,
  s.DisplayOrder, a.DisplayOrder AS ActivityOrder, s.ContentType, s.IdObjectLong, s.IdModule, s.CodeModule
FROM ep_subactivity s JOIN ep_activity a ON a.Id = s.IdActivity
WHERE NOT s._Deleted AND NOT a._Deleted
"""

PREVIOUS_UNIT_SQL = r"""
SELECT Id, IdPath, DisplayOrder,
  lag(Id) OVER w AS prev_id, lag(DisplayOrder) OVER w AS prev_order, lead(Id) OVER w IS NULL AS is_last
FROM ep_unit WHERE NOT _Deleted
WINDOW w AS (PARTITION BY IdPath ORDER BY DisplayOrder, Id)
"""

QUIZZES_IN_PATHS_SQL = r"""
SELECT IdObjectLong, count(*) AS items, count(*) FILTER (WHERE NOT _Deleted) AS live_items,
  count(DISTINCT IdPath) AS paths
FROM ep_subactivity WHERE IdModule = 30 GROUP BY IdObjectLong
"""

SECTION_SLOT_PLACEMENT_SQL = r"""
WITH sec AS (""" + PATH_SECTIONS_SQL + r"""),
sub AS (""" + PATH_SUBSECTIONS_SQL + r"""),
hdr AS (
  SELECT IdPath, Id AS IdUnit, DisplayOrder AS so, Id AS sid, false AS is_sub, NULL::INTEGER AS sub_order,
         NULL::BIGINT AS subid, Id AS header_id FROM sec
  UNION ALL
  SELECT s.IdPath, s.Id, s.DisplayOrder, s.Id, true, b.DisplayOrder, b.Id, b.Id
  FROM sub b JOIN sec s ON s.Id = b.Id_section
), slots AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY IdPath ORDER BY so, sid, is_sub, sub_order, subid) AS INTEGER) AS slot FROM hdr
), items AS (
  SELECT m.IdPath, m.Id, m.IdUnit, m.ActivityOrder FROM (""" + PATH_ACTIVITIES_SQL + r""") m
  WHERE m.IdUnit IN (SELECT Id FROM sec)
), best AS (
  SELECT i.Id, h.slot, h.header_id FROM items i JOIN slots h ON h.IdUnit = i.IdUnit AND h.is_sub AND h.sub_order < i.ActivityOrder
  QUALIFY row_number() OVER (PARTITION BY i.Id ORDER BY h.sub_order DESC, h.subid DESC) = 1
)
SELECT i.IdPath, i.Id, i.IdUnit, coalesce(b.slot, s.slot) AS slot, coalesce(b.header_id, i.IdUnit) AS header_id,
  b.slot IS NOT NULL AS is_subsection
FROM items i LEFT JOIN best b ON b.Id = i.Id LEFT JOIN slots s ON s.IdUnit = i.IdUnit AND NOT s.is_sub
"""

DESCRIPTION_FILE_LINKS_SQL = r"""
WITH d AS (
  SELECT Id, 'description' AS source, CAST(generate_subscripts(h, 1) AS INTEGER) AS position, unnest(h) AS href
  FROM (SELECT Id, regexp_extract_all(coalesce(Description, ''), '<a\s[^>]*?href="([^"]*)"', 1) AS h FROM ep_subactivity)
), l AS (
  SELECT Id, 'link' AS source, 0 AS position, Link AS href FROM ep_subactivity WHERE Link IS NOT NULL
), a AS (SELECT Id, source, position, replace(href, '&amp;', '&') AS href FROM (SELECT * FROM d UNION ALL SELECT * FROM l))
SELECT Id, source, position,
  TRY_CAST(nullif(regexp_extract(href, '[?&]idFile=([^&#]*)', 1), '') AS BIGINT) AS idFile,
  TRY_CAST(nullif(regexp_extract(href, '[?&]idCommunity=([^&#]*)', 1), '') AS BIGINT) AS idCommunity
FROM a WHERE TRY_CAST(nullif(regexp_extract(href, '[?&]idFile=([^&#]*)', 1), '') AS BIGINT) IS NOT NULL
"""


def path_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files used by path material items, one row per community and file, plus
    files linked only from the lesson diary of a known community."""
    s = Source(spark, source_dir)
    mat = s.ep_subactivity.where(F.col("CodeModule") == "SRVMATER").select(
        "IdCommunity", F.col("IdObjectLong").alias("idFile")).distinct()
    o = s.orario.select("EVNT_CMNT_id", F.explode(anchor_hrefs("PREV_ProgrammaSvolto")).alias("href"))
    diary = o.select(F.col("EVNT_CMNT_id").alias("IdCommunity"),
                     url_param("href", "idFile").try_cast("long").alias("idFile")).where(
        F.col("idFile").isNotNull()).distinct()
    known = s.comunita.select(F.col("CMNT_id").alias("IdCommunity"))
    diary_only = diary.join(known, "IdCommunity", "left_semi").join(mat, ["IdCommunity", "idFile"], "left_anti")
    return mat.withColumn("source", F.lit("path")).unionByName(diary_only.withColumn("source", F.lit("diary")))
