"""Enrolments of a community with many members and many courses, which is made up for these tests."""

import pytest
from pyspark.sql import functions as F

from trasloco.operators import numbering
from trasloco.plans import enrolments, requests
from trasloco.sources.schemas import SCHEMAS
from trasloco.sources.tables import table_path

MEMBERS, PATHS = 600, 12


def write_tables(spark, folder, tables):
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).write.parquet(table_path(folder, name))


@pytest.fixture(scope="module")
def community(spark, tmp_path_factory):
    """600 people in one community: half students, who are assigned to ten of its twelve paths, half former members."""
    folder = str(tmp_path_factory.mktemp("community"))
    student, former = {"RLPC_TPRL_id": 4, "RLPC_TPRL_nome": "Studente"}, {"RLPC_TPRL_id": 38, "RLPC_TPRL_nome": "Formazione permanente"}
    tables = {
        "comunita": [{"CMNT_id": 7, "CMNT_idPadre": 0, "CMNT_nome": "Alfa"}],
        "persona": [{"PRSN_id": i, "PRSN_login": f"p{i}", "PRSN_mail": f"p{i}@x.it"} for i in range(MEMBERS)],
        "ruolo_persona_comunita": [{"RLPC_CMNT_id": 7, "RLPC_PRSN_id": i, **(student if i % 2 else former)} for i in range(MEMBERS)],
        "ep_path": [{"Id": p, "IdCommunity": 7, "Name": f"P{p}", "_Deleted": False} for p in range(1, PATHS + 1)],
        "ep_unit": [{"Id": p, "IdCommunity": 7, "IdPath": p, "_Deleted": False} for p in range(1, PATHS + 1)],
        "ep_assignment": [{"Id": p, "IdCommunity": 7, "IdPath": p, "IdRoleCommunity": 4} for p in range(1, PATHS - 1)],
        "orario": [{"ORRI_id": 1, "EVNT_CMNT_id": 7}],
    }
    write_tables(spark, folder, tables)
    return folder


@pytest.mark.parametrize(("job", "rows"), [
    (enrolments.path_enrolments, 300 * 10),
    (enrolments.community_enrolments, 600 * 13),
    (enrolments.group_members, 300 * 13),
], ids=lambda x: getattr(x, "__name__", None))
def test_rows_of_one_community_come_from_several_tasks(spark, community, job, rows):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = [r["count"] for r in job(spark, community).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(tasks) == rows
    assert len(tasks) > 1


@pytest.mark.parametrize("job", [requests.suspended_enrolment_outbox, enrolments.inactive_enrolments, enrolments.community_enrolments],
                         ids=lambda job: job.__name__)
def test_members_small_enough_to_broadcast_still_give_rows_from_several_tasks(spark, community, job):
    tasks = job(spark, community).groupBy("Id_Path", F.spark_partition_id().alias("task")).count()
    assert min(r["tasks"] for r in tasks.groupBy("Id_Path").agg(F.countDistinct("task").alias("tasks")).collect()) > 2


@pytest.mark.parametrize(("job", "rows"), [
    (enrolments.active_enrolment_plan, 300 * 10 + 600),
    (enrolments.enrolment_outbox, 3 * (300 * 10 + 600)),
    (enrolments.group_member_outbox, 2 * 300),
    (requests.suspended_enrolment_outbox, 6 * 300 * 13),
], ids=lambda x: getattr(x, "__name__", None))
def test_members_are_numbered_once_whatever_the_number_of_courses(spark, community, monkeypatch, job, rows):
    kept, stabilise = [], numbering.stabilise

    def noted(df):
        kept.append((out := stabilise(df)).count())
        return out

    monkeypatch.setattr(numbering, "stabilise", noted)
    assert job(spark, community).count() == rows
    assert kept and max(kept) <= MEMBERS


def test_blocks_follow_the_order_of_members_across_lists(spark, community):
    e = enrolments.EnrolmentInputs(enrolments.Source(spark, community))
    numbered = enrolments.build_active_rows(e)
    again = enrolments.number_active_rows(e.community_enrolments(), e.path_enrolments())
    assert numbered.exceptAll(again).count() == again.exceptAll(numbered).count() == 0


def test_group_members_keep_their_place_in_blocks_that_span_lists(spark, community):
    found = enrolments.group_member_outbox(spark, community)
    again = enrolments.group_member_requests(enrolments.active_enrolment_plan(spark, community))
    assert found.count() == again.count() > 0
    assert found.exceptAll(again).count() == again.exceptAll(found).count() == 0


def exchanges(node):
    """The columns of every shuffle in a physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    below = [node.children().apply(i) for i in range(node.children().size())]
    return [node.output().mkString(" ")] * (node.nodeName() == "Exchange") + [x for child in below for x in exchanges(child)]


@pytest.mark.parametrize(("table", "column"), [
    (lambda e: e.members(), "RLPC_CMNT_id#"),
    (lambda e: enrolments.build_active_rows(e), "username#"),
], ids=["memberships", "numbered members"])
def test_members_are_shuffled_once(spark, community, table, column):
    """Memberships meet their accounts, and numbered members the courses, in one shuffle each; nothing collected from them is shuffled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        e = enrolments.EnrolmentInputs(enrolments.Source(spark, community))
        shuffled = exchanges(table(e)._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len([x for x in shuffled if column in x]) == 1
    assert not any("IdCommunity#" in x and "buf#" in x and "roles#" in x for x in shuffled)


def test_repeated_people_and_memberships_are_enrolled_once_per_account(spark, tmp_path):
    """Made up for this test: person 1 is stored twice with two logins, and some memberships repeat or lack values."""
    member = {"RLPC_CMNT_id": 7, "RLPC_PRSN_id": 1, "RLPC_TPRL_id": 4, "RLPC_TPRL_nome": "Studente"}
    write_tables(spark, str(tmp_path), {
        "comunita": [{"CMNT_id": 7, "CMNT_idPadre": 0, "CMNT_nome": "Alfa"}],
        "persona": [{"PRSN_id": i, "PRSN_login": x, "PRSN_mail": f"{x}@x.it"} for i, x in ((1, "a"), (1, "b"), (2, "c"), (None, "d"))],
        "ruolo_persona_comunita": [member, member, {**member, "RLPC_TPRL_nome": None}, {**member, "RLPC_CMNT_id": None}, {**member, "RLPC_PRSN_id": None},
                                   {**member, "RLPC_PRSN_id": 2, "RLPC_TPRL_id": -4}, {**member, "RLPC_PRSN_id": 2}],
        "ep_path": [], "ep_unit": [], "ep_assignment": [],
        "orario": [{"ORRI_id": 1, "EVNT_CMNT_id": 7}],
    })
    enrolled = [("a", None), ("a", "Studente"), ("b", None), ("b", "Studente"), ("c", "Studente")]
    rows = enrolments.community_enrolments(spark, str(tmp_path)).collect()
    assert sorted(((r.username, r.TPRL_nome) for r in rows), key=str) == sorted(enrolled, key=str)
    plan = enrolments.active_enrolment_plan(spark, str(tmp_path)).collect()
    assert sorted(((r.username, r.TPRL_nome) for r in plan), key=str) == sorted(enrolled, key=str)
    assert {(r.IdCommunity, r.Id_Path, r.roleId, r.block_id) for r in plan} == {(7, 0, 6, 0)}


def test_rows_of_courses_are_never_shuffled_for_their_group_requests(spark, community):
    plan = enrolments.group_member_outbox(spark, community)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window " in f" {line.lstrip(' :+-')}"]
    assert windows and not any("Id_Path" in line for line in windows)


def test_parameters_of_former_members_are_written_before_they_meet_the_courses(spark, community):
    plan = requests.suspended_enrolment_outbox(spark, community)._jdf.queryExecution().optimizedPlan().toString()
    after_courses = plan.partition("Join ")[0]
    assert after_courses != plan and "Generate " not in after_courses
