"""Request tables for loading the target, and the load run that writes them.

Each request is a set of rows with an endpoint, the columns that name the
request, and one parameter with its value per row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trasloco.functions.text import remove_all_ws
from trasloco.operators.numbering import row_index
from trasloco.operators.outbox import outbox, parameter_rows
from trasloco.plans import catalogue, diary, enrolments, layout, progress, scorm, sizing, users
from trasloco.sources.handoff import scratch_folder, write_parquet
from trasloco.sources.tables import Source

COURSE_FORMAT = "remuiformat"
COURSE_FORMAT_OPTION = "remuicourseformat"


def category_create_outbox(spark: SparkSession, source_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Requests that create the course categories, to be sent level by level.

    A category whose parents form a loop has no level; it goes below the root."""
    plan = catalogue.category_load_plan(spark, source_dir, existing)
    parent = F.when(F.col("level").isNull(), F.lit(0)).otherwise(F.col("parent_idnumber"))
    plan = plan.select("idnumber", F.coalesce("level", F.lit(1)).alias("level"), "name", parent.alias("parent"))
    return parameter_rows(plan, "core_course_create_categories", ["idnumber", "level"],
                          {"categories[0][name]": F.col("name"), "categories[0][parent]": F.col("parent")})


def course_create_outbox(spark: SparkSession, source_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Requests that create each course in its category with its number of sections.

    ``existing`` has the shortnames that the target has already."""
    s = Source(spark, source_dir)
    courses = catalogue.courses_of(s).select("IdCommunity", "Id_Path", "name", "shortname")
    if existing is not None:
        courses = courses.join(existing.select("shortname"), "shortname", "left_anti")
    categories = catalogue.build_categories(s.comunita, s.ep_path).select(F.col("idnumber").alias("categoryid"))
    parents = s.comunita.select(F.col("CMNT_id").alias("IdCommunity"), F.col("CMNT_idPadre").alias("categoryid")).join(
        categories, "categoryid", "left_semi")
    route = sizing.course_route(spark, source_dir)
    sections = F.when(F.col("route") == "flat", F.lit(1)).otherwise(F.col("sections"))
    rows = courses.join(route, ["IdCommunity", "Id_Path"]).join(parents, "IdCommunity", "left")
    return parameter_rows(rows, "core_course_create_courses", ["IdCommunity", "Id_Path"], {
        "courses[0][fullname]": F.col("name"),
        "courses[0][shortname]": F.col("shortname"),
        "courses[0][categoryid]": F.coalesce("categoryid", F.lit(0)),
        "courses[0][numsections]": sections,
        "courses[0][format]": F.lit(COURSE_FORMAT),
        "courses[0][courseformatoptions][0][name]": F.lit(COURSE_FORMAT_OPTION),
        "courses[0][courseformatoptions][0][value]": F.lit(1),
    })


def _shortnames(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.course_catalogue(spark, source_dir).select("IdCommunity", "Id_Path", "shortname")


def group_create_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """One request per course that creates its edition and 'Formazione permanente' groups."""
    place = F.row_number().over(Window.partitionBy("IdCommunity", "Id_Path").orderBy("group_name", "group_idnumber")) - 1
    groups = enrolments.course_groups(spark, source_dir).withColumn("_i", place)
    fields = {"idnumber": F.col("group_idnumber"), "name": F.col("group_name"), "description": F.col("group_name"),
              "courseid": F.col("shortname")}
    rows = groups.join(_shortnames(spark, source_dir), ["IdCommunity", "Id_Path"]).withColumn("_block", F.lit(0))
    return outbox(rows, "core_group_create_groups", "groups", "_block", "_i", fields, ["IdCommunity", "Id_Path"]).drop("block_id")


def suspended_enrolment_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that enrol former members with a past end date and add them to their course's group.

    A member's parameters are the same in every course but for the course's name,
    so they are written once per member and only then meet the courses."""
    group = F.concat(F.col("IdCommunity").cast("string"), F.lit(enrolments.PERMANENT_GROUP_SUFFIX))
    enrol = {"courseid": F.lit(None), "roleid": F.col("roleId"), "userid": F.col("login"), "timeend": F.col("timeend")}

    def parameters(members: DataFrame) -> DataFrame:
        keys = ["IdCommunity", "username"]
        return outbox(members, "enrol_manual_enrol_users", "enrolments", "block_id", "block_pos", enrol, keys).unionByName(
            outbox(members, "core_group_add_group_members", "members", "block_id", "block_pos", {"groupid": group, "userid": F.col("login")}, keys))

    rows = enrolments.build_inactive(enrolments.EnrolmentInputs(Source(spark, source_dir)), _shortnames(spark, source_dir), prepare=parameters)
    # the course's name is the only value that members leave open
    return rows.select("endpoint", "IdCommunity", "Id_Path", "block_id", "param", F.coalesce("value", "shortname").alias("value"))


def attendance_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that create an attendance register and its session for every slot of a diary course."""
    plan = diary.diary_session_plan(spark, source_dir).select("EVNT_CMNT_id", "ORRI_EVNT_id", "ORRI_id", "sessdate", "duration")
    numbered = row_index(plan, ["EVNT_CMNT_id"], ["sessdate", "ORRI_EVNT_id", "ORRI_id"], "_n")
    courses = _shortnames(spark, source_dir).where("Id_Path = 0").select(F.col("IdCommunity").alias("EVNT_CMNT_id"), "shortname")
    titles = diary.lesson_diary(spark, source_dir).select("ORRI_id", "Section_Name")
    rows = numbered.join(courses, "EVNT_CMNT_id").join(titles, "ORRI_id")
    register = {"courseid": F.col("shortname"), "name": F.col("Section_Name"), "sectionid": F.col("_n") + 1}
    session = {"attendanceid": F.col("ORRI_id"), "sessiontime": F.col("sessdate"), "duration": F.col("duration")}
    return parameter_rows(rows, "mod_attendance_add_attendance", ["ORRI_id"], register).unionByName(
        parameter_rows(rows, "mod_attendance_add_session", ["ORRI_id"], session))


def completion_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """One request per account and completed content item, with what its merged duplicates completed."""
    s = Source(spark, source_dir)
    done = progress.build_completed(s.ep_stat, s.ep_path, s.ruolo_persona_comunita).where("IdSubActivity != 0")
    items = layout.build_modules(s.ep_activity, s.ep_subactivity).select(F.col("Id").alias("IdSubActivity"))
    people = users.account_of_person(s.persona).withColumnRenamed("PRSN_id", "IdPerson")
    rows = done.select("IdPerson", "IdSubActivity").distinct().join(items, "IdSubActivity", "left_semi").join(people, "IdPerson").select(
        F.col("account_PRSN_id").alias("PRSN_id"), "IdSubActivity", remove_all_ws("account_username").alias("login")).distinct()
    return parameter_rows(rows, "core_completion_override_activity_completion_status", ["PRSN_id", "IdSubActivity"],
                          {"userid": F.col("login"), "cmid": F.col("IdSubActivity"), "newstate": F.lit(1)})


def account_delete_requests(plan: DataFrame) -> DataFrame:
    """Requests that delete target accounts before a reload, one per block of ``build_users_to_delete``."""
    return plan.select(F.lit("core_user_delete_users").alias("endpoint"), "block_id",
                       F.format_string("userids[%d]", "idx").alias("param"), F.col("target_user_id").cast("string").alias("value"))


def cohort_create_requests(plan: DataFrame, category: int) -> DataFrame:
    """One request per cohort of ``build_cohort_plan``, which has those with created courses, in the given target category."""
    cohorts = plan.groupBy("cohort_idnumber").agg(F.min("cohort_name").alias("cohort_name"))
    return parameter_rows(cohorts, "core_cohort_create_cohorts", ["cohort_idnumber"], {
        "cohorts[0][categorytype][type]": F.lit("id"), "cohorts[0][categorytype][value]": F.lit(category),
        "cohorts[0][name]": F.col("cohort_name"), "cohorts[0][idnumber]": F.col("cohort_idnumber")})


def dependency_requests(edges: DataFrame) -> DataFrame:
    """One request per rule of ``build_dependency_edges``: the target activity opens when the source is completed."""
    return parameter_rows(edges.distinct(), "local_modcustomfields_update_activity_dependency", ["PathId", "IdSource", "IdDestination"], {
        "sourceactivity": F.col("source_target_id"), "sourcemodule": F.col("source_module"),
        "targetactivity": F.col("destination_target_id"), "targetmodule": F.col("destination_module")})


def migration_load_run(spark: SparkSession, source_dir: str, out_dir: str | None = None, password: str | None = None) -> DataFrame:
    """Write the request tables in the order in which the target needs them, and count what each holds.

    A run into the same folder replaces its tables.  Without a folder they go
    to a new one below the session's checkpoint folder."""
    steps: list[tuple[str, Callable[[], DataFrame]]] = [
        ("user_create_outbox", lambda: users.user_create_outbox(spark, source_dir, password)),
        ("category_create_outbox", lambda: category_create_outbox(spark, source_dir)),
        ("course_create_outbox", lambda: course_create_outbox(spark, source_dir)),
        ("attendance_outbox", lambda: attendance_outbox(spark, source_dir)),
        ("group_create_outbox", lambda: group_create_outbox(spark, source_dir)),
        ("enrolment_outbox", lambda: enrolments.enrolment_outbox(spark, source_dir)),
        ("suspended_enrolment_outbox", lambda: suspended_enrolment_outbox(spark, source_dir)),
        ("completion_outbox", lambda: completion_outbox(spark, source_dir)),
        ("scorm_tracking_outbox", lambda: scorm.scorm_tracking_outbox(spark, source_dir)),
    ]
    folder, reports = (out_dir or scratch_folder(spark, "load")).rstrip("/"), []
    for step, (name, build) in enumerate(steps, 1):
        write_parquet(build(), f"{folder}/{name}")
        written = spark.read.parquet(f"{folder}/{name}")
        request = [c for c in written.columns if c not in ("param", "value")]
        held = written.groupBy(*request).agg(F.count(F.lit(1)).alias("rows")).agg(
            F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("rows"), F.lit(0)).alias("parameters"))
        reports.append(held.select(F.lit(step).alias("step"), F.lit(name).alias("outbox"), "requests", "parameters"))
    return reduce(DataFrame.union, reports)
