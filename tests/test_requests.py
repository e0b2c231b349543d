"""Duplicate links, request tables, the load run and reports, checked on invented rows and on the sample extract."""

import datetime as dt
import re

import pandas as pd
import pytest
from samples import sf_dir

from trasloco.functions.html import remove_routed_links, routed_links
from trasloco.functions.text import email_is_valid
from trasloco.plans import questionnaires, reports, requests, users
from trasloco.sources.schemas import SCHEMAS
from trasloco.sources.tables import Source


def one(spark, value, function):
    return spark.createDataFrame([(value,)], "v string").select(function("v").alias("r")).first().r


def test_an_address_may_start_with_an_underscore(spark):
    assert one(spark, "_mario@x.it", email_is_valid)
    assert not one(spark, "-mario@x.it", email_is_valid)


def test_only_routed_links_are_removed(spark):
    text = '<A HREF="/modules/other/x">kept</A><a href="/Modules/x?idFile=7">gone</a>'
    assert one(spark, text, remove_routed_links) == '<A HREF="/modules/other/x">kept</A>'
    assert [x.value for x in one(spark, text, routed_links)] == ["7"]


def person(i, login, mail, day):
    """An invented person who last logged in on this day of a month."""
    given = {"PRSN_id": i, "PRSN_login": login, "PRSN_mail": mail, "PRSN_ultimoCollegamento": dt.datetime(2020, 1, day)}
    return [given.get(f.name) for f in SCHEMAS["persona"].fields]


def test_every_duplicate_is_linked_to_one_kept_account(spark):
    people = [
        person(1, "anna", "a@x.it", 9),
        person(2, "Anna ", "b@x.it", 8),  # same username as 1
        person(3, "carla", "A@x.it", 7),  # same e-mail as 1
        person(4, "carla", "d@x.it", 6),  # lost to 3, who lost to 1
        person(5, "elsa", "e@x.it", 5),
    ]
    persona = spark.createDataFrame(people, SCHEMAS["persona"])
    found = {tuple(r) for r in users.build_account_links(persona).collect()}
    assert found == {(2, 1, "anna", "username"), (3, 1, "anna", "email"), (4, 1, "anna", "chain")}
    assert {r.account_PRSN_id for r in users.account_of_person(persona).collect()} == {1, 5}


def test_links_cover_all_duplicates_of_the_extract(spark):
    links = users.duplicate_account_links(spark, sf_dir()).toPandas()
    assert sorted(links.PRSN_id) == sorted(r.PRSN_id for r in users.user_duplicates(spark, sf_dir()).collect())
    assert set(links.account_PRSN_id) <= {r.PRSN_id for r in users.user_accounts(spark, sf_dir()).collect()}


@pytest.fixture(scope="module")
def load(spark, tmp_path_factory):
    """Tables and reports of two load runs into one folder."""
    folder = str(tmp_path_factory.mktemp("load"))
    runs = [requests.migration_load_run(spark, sf_dir(), folder, "made-up").toPandas() for _ in range(2)]
    return runs, {name: spark.read.parquet(f"{folder}/{name}").toPandas() for name in runs[0].outbox}


def test_a_second_load_run_leaves_the_same_tables(load):
    (first, second), tables = load
    pd.testing.assert_frame_equal(first, second)
    assert first.step.tolist() == list(range(1, 10))
    assert {row.outbox: row.parameters for row in first.itertuples()} == {name: len(rows) for name, rows in tables.items()}


def test_no_parameter_occurs_twice_in_a_request(load):
    for name, rows in load[1].items():
        keys = [c for c in rows.columns if c != "value"]
        assert len(rows) and not rows.duplicated(keys).any(), name


def test_completions_of_merged_people_go_to_their_account(spark, load):
    s = Source(spark, sf_dir())
    accounts = {r.PRSN_id: (r.account_PRSN_id, re.sub(r"\s", "", r.account_username)) for r in users.account_of_person(s.persona).collect()}
    stat, paths, members = s.ep_stat.toPandas(), s.ep_path.toPandas(), s.ruolo_persona_comunita.toPandas()
    activities = set(s.ep_activity.where("NOT _Deleted").toPandas().Id)
    items = s.ep_subactivity.where("NOT _Deleted").toPandas()
    live = set(items[items.IdActivity.isin(activities)].Id)
    stat = stat[(stat.Completion == 100) & stat.IdSubActivity.isin(live)].merge(paths[["Id", "IdCommunity"]], left_on="IdPath", right_on="Id")
    enrolled = set(zip(members.RLPC_PRSN_id, members.RLPC_CMNT_id))
    expected = {(*accounts[p], int(i)) for p, i, c in zip(stat.IdPerson, stat.IdSubActivity, stat.IdCommunity) if (p, c) in enrolled and p in accounts}
    sent = load[1]["completion_outbox"].pivot(index=["PRSN_id", "IdSubActivity"], columns="param", values="value").reset_index()
    assert {(r.PRSN_id, r.userid, int(r.cmid)) for r in sent.itertuples()} == expected


def test_quiz_requests_keep_every_chosen_option(spark):
    s = Source(spark, sf_dir())
    plan = questionnaires.quiz_attempt_plan(spark, sf_dir())
    attempts = questionnaires.attempts_of_accounts(s.qs_risposta, s.persona)
    sent = questionnaires.quiz_attempt_outbox(spark, sf_dir()).toPandas()
    assert not sent.duplicated(["endpoint", "RSQS_Id", "param"]).any()
    ours = plan.join(attempts, "RSQS_Id", "left_semi")
    assert sent.param.str.endswith("[choice]").sum() == ours.count() > 0
    assert sent.param.str.endswith("][value]").sum() == ours.select("RSQS_Id", "DMND_Id", "LKQD_NumeroDomanda").distinct().count()
    assert set(sent[sent.param == "userid"].RSQS_Id) == {r.RSQS_Id for r in ours.select("RSQS_Id").distinct().collect()}


def test_history_adds_up_to_the_tables(spark):
    found = reports.history_coverage(spark, sf_dir()).toPandas()
    s = Source(spark, sf_dir())
    for name, column in reports.HISTORY.items():
        own = found[found.source == name]
        assert own.records.sum() == s.table(name).count()
        assert own.people.sum() == s.table(name).selectExpr(f"trim(CAST({column} AS string)) AS p").distinct().count()
    assert {"account", "linked", "rejected"} <= set(found.fate)


def test_survey_results_and_item_analysis_by_pandas(spark):
    answers = Source(spark, sf_dir()).qs_risposta
    rows = answers.toPandas()
    rows = rows[rows.RSQS_DataFine.notna()]
    quiz = rows[rows.QSTN_Tipo.isin([5, 7]) & (rows.DMND_Tipo == 3)]
    marked = quiz.assign(x=quiz.isCorretta.eq(True)).groupby(["RSQS_QSTN_Id", "RSQS_Id", "DMND_Id"]).x.min().astype(int).reset_index()
    marked["y"] = marked.groupby(["RSQS_QSTN_Id", "RSQS_Id"]).x.transform("sum") - marked.x
    found = reports.build_item_analysis(answers).toPandas().set_index(["RSQS_QSTN_Id", "DMND_Id"])
    groups = dict(list(marked.groupby(["RSQS_QSTN_Id", "DMND_Id"])))
    assert set(groups) == set(found.index)
    for key, group in groups.items():
        varies = group.x.nunique() > 1 and group.y.nunique() > 1
        row = found.loc[key]
        assert (row.attempts, row.right_answers) == (len(group), group.x.sum())
        assert row.discrimination == pytest.approx(group.x.corr(group.y), abs=2e-6) if varies else pd.isna(row.discrimination)
    survey = rows[rows.QSTN_Tipo == 0]
    results = reports.build_survey_results(answers.union(answers)).toPandas()
    assert len(results) == len(survey.groupby(["RSQS_QSTN_Id", "DMND_Id", "DMND_Tipo", "NumeroOpzione"], dropna=False))
    assert results.answers.sum() == len(survey.drop_duplicates(["RSQS_QSTN_Id", "DMND_Id", "DMND_Tipo", "NumeroOpzione", "RSQS_Id"]))
    assert results.share.between(0, 1, inclusive="right").all()
    rated = survey[survey.DMND_Tipo == 1].drop_duplicates(["RSQS_QSTN_Id", "DMND_Id", "NumeroOpzione", "RSQS_Id", "Valore"])
    means = rated.groupby(["RSQS_QSTN_Id", "DMND_Id", "NumeroOpzione"]).Valore.mean()
    got = results[results.DMND_Tipo == 1].set_index(["RSQS_QSTN_Id", "DMND_Id", "NumeroOpzione"]).mean_value
    pd.testing.assert_series_equal(got.sort_index(), means.astype(float), check_names=False)
