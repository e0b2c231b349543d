"""Invariants of the products and the shape of their physical plans."""

import pytest
from pyspark.sql import functions as F

from samples import sf_dir
from trasloco.plans import (
    catalogue,
    enrolments,
    layout,
    quality,
    questionnaires,
    users,
)
from trasloco.sources.tables import Source


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_accounts_unique_and_disjoint_from_duplicates(spark):
    d = sf_dir("sf0.01")
    acc = users.user_accounts(spark, d)
    dup = users.user_duplicates(spark, d)
    cand = users.account_candidates(Source(spark, d).persona)
    assert acc.count() == acc.select("username").distinct().count() == acc.select("email").distinct().count()
    assert acc.join(dup, "PRSN_id").count() == 0
    assert acc.count() + dup.count() == cand.count()


def test_blocks_never_exceed_their_size(spark):
    d = sf_dir("sf0.01")
    active = enrolments.active_enrolment_plan(spark, d)
    assert active.groupBy("IdCommunity", "Id_Path", "block_id").count().agg(F.max("count")).first()[0] <= 10
    inactive = enrolments.inactive_enrolments(spark, d)
    assert inactive.groupBy("IdCommunity", "Id_Path", "block_id").count().agg(F.max("count")).first()[0] <= 20
    plan = users.user_create_plan(spark, d)
    assert plan.groupBy("block_id").count().agg(F.max("count")).first()[0] <= 100
    assert plan.count() == users.user_accounts(spark, d).count()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_enrolment_outbox_uses_the_block_numbering(spark, sample):
    """The outbox takes each row's place in its block from the block
    numbering; numbering the finished plan within each block again must give
    the same requests, and every block must hold places 0..n-1."""
    d = sf_dir(sample)
    fast = enrolments.enrolment_outbox(spark, d)
    again = enrolments.enrolment_requests(enrolments.active_enrolment_plan(spark, d), catalogue.course_catalogue(spark, d))
    assert fast.count() == again.count() > 0
    assert fast.exceptAll(again).count() == 0 and again.exceptAll(fast).count() == 0
    e = enrolments.EnrolmentInputs(Source(spark, d))
    numbered = enrolments.number_active_rows(e.community_enrolments(), e.path_enrolments())
    per_block = numbered.groupBy("IdCommunity", "Id_Path", "block_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("block_pos").alias("lo"), F.max("block_pos").alias("hi"),
        F.countDistinct("block_pos").alias("distinct_pos"))
    assert per_block.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)
                           | (F.col("distinct_pos") != F.col("n")) | (F.col("n") > 10)).count() == 0


def test_blocked_members_are_not_enrolled(spark):
    e = enrolments.community_enrolments(spark, sf_dir("sf0.01"))
    assert e.where(F.col("roleId") == 7).count() == 0


def test_every_item_of_a_section_gets_one_slot(spark):
    d = sf_dir("sf0.01")
    placed = layout.section_slot_placement(spark, d)
    assert placed.count() == placed.select("Id").distinct().count()
    assert placed.where(F.col("slot").isNull()).count() == 0


def test_container_contents_are_loose_questionnaires_once(spark):
    from datetime import datetime

    from trasloco.sources.schemas import SCHEMAS

    def answer(rsqs, qstn, tipo, comm):
        row = dict.fromkeys(SCHEMAS["qs_risposta"].fieldNames())
        row.update(RSQS_Id=rsqs, RSQS_QSTN_Id=qstn, QSTN_Tipo=tipo, QSGR_CMNT_Id=comm, QSML_Nome=f"Q{qstn}",
                   RSQS_DataInizio=datetime(2019, 1, 1), DMND_Id=1)
        return tuple(row[c] for c in SCHEMAS["qs_risposta"].fieldNames())

    qs = spark.createDataFrame([answer(1, 10, 0, 5), answer(2, 10, 0, 5), answer(3, 11, 5, 5), answer(4, 12, 1, 5),
                                answer(5, 13, 7, 6), answer(6, 14, 5, 99)], SCHEMAS["qs_risposta"])
    sub = spark.createDataFrame([(1, 30, 11), (2, 12, 13)], "Id long, IdModule int, IdObjectLong long")
    com = spark.createDataFrame([(5, " Alfa "), (6, "Beta")], "CMNT_id long, CMNT_nome string")
    got = sorted(tuple(r) for r in questionnaires.build_container_courses(qs, sub, com).collect())
    # 11 is placed in a path, 12 is a question bank, 14 has no known community
    assert got == [(5, "Alfa - questionari", "5_container", 10, 0), (6, "Beta - questionari", "6_container", 13, 7)]


def test_cohorts_take_every_course_of_their_community(spark):
    cohorts = spark.createDataFrame([("c1", "Uno", 1), ("c1", "Uno", 1), ("c2", "Due", 2), ("c3", "Tre", 9)],
                                    "idnumber string, name string, IdCommunity long")
    courses = spark.createDataFrame([(1, 0, "d_1"), (1, 5, "p_1_5"), (2, 7, "p_2_7")],
                                    "IdCommunity long, Id_Path long, shortname string")
    got = sorted(tuple(r) for r in catalogue.build_cohort_plan(cohorts, courses).collect())
    assert got == [("c1", "Uno", 1, 0, "d_1"), ("c1", "Uno", 1, 5, "p_1_5"), ("c2", "Due", 2, 7, "p_2_7")]
