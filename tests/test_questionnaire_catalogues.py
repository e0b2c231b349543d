"""The catalogues of questionnaires, questions and options against plain loops over the answer rows."""

import re
from collections import defaultdict
from datetime import timezone

import pytest
from samples import sf_dir

from trasloco.plans import questionnaires
from trasloco.sources.tables import Source


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def extract(spark, request):
    folder = sf_dir(request.param)
    return spark, folder, Source(spark, folder).qs_risposta.collect()


def grouped(rows, *columns):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[c] for c in columns)].append(r)
    return groups


def filled(rows, column):
    return [r[column] for r in rows if r[column] is not None]


def least(rows, column):
    return min(filled(rows, column), default=None)


def epoch(time):
    return int(time.replace(tzinfo=timezone.utc).timestamp()) if time else 0


def table(df, *key):
    rows = df.collect()
    found = {tuple(r[k] for k in key): r.asDict() for r in rows}
    assert len(found) == len(rows) > 0
    return found


def test_questionnaires(extract):
    spark, folder, rows = extract
    kinds = {0: "survey", 1: "question_bank", 5: "quiz", 7: "quiz"}
    expected = {}
    for (quiz,), own in grouped(rows, "RSQS_QSTN_Id").items():
        kind = least(own, "QSTN_Tipo")
        drawn = max(len({r["DMND_Id"] for r in attempt}) for attempt in grouped(own, "RSQS_Id").values())
        expected[quiz,] = {
            "QSTN_Id": quiz, "QSTN_Tipo": kind, "QSGR_CMNT_Id": least(own, "QSGR_CMNT_Id"), "QSML_Nome": least(own, "QSML_Nome"),
            "time_open": epoch(least(own, "RSQS_DataInizio")), "time_close": epoch(max(filled(own, "RSQS_DataFine"), default=None)),
            "is_random": kind == 7, "max_questions": drawn if kind == 7 else None, "kind": kinds.get(kind)}
    assert table(questionnaires.questionnaire_catalogue(spark, folder), "QSTN_Id") == expected
    communities = {r["CMNT_id"]: r for r in Source(spark, folder).comunita.collect()}
    banks = {}
    for q in expected.values():
        if q["QSTN_Tipo"] == 1:
            home = communities.get(q["QSGR_CMNT_Id"])
            banks[q["QSTN_Id"],] = (home and home["CMNT_nome"], home and home["CMNT_ORGN_id"], q["QSML_Nome"])
    found = questionnaires.question_bank_by_organisation(spark, folder).collect()
    assert {(r["QSTN_Id"],): (r["CMNT_nome"], r["CMNT_ORGN_id"], r["QSML_Nome"]) for r in found} == banks and len(found) == len(banks)
    quizzes = {(r["QSTN_Id"],): (r["max_questions"], r["category_idnumber"]) for r in questionnaires.random_quiz_payload(spark, folder).collect()}
    assert quizzes == {key: (q["max_questions"], q["QSGR_CMNT_Id"]) for key, q in expected.items() if q["is_random"]}


def test_questions(extract):
    spark, folder, rows = extract
    finished = [r for r in rows if r["RSQS_DataFine"] is not None]
    attempts = {quiz: {r["RSQS_Id"] for r in own} for (quiz,), own in grouped(finished, "RSQS_QSTN_Id").items()}
    answered = {key: {r["RSQS_Id"] for r in own} for key, own in grouped(finished, "RSQS_QSTN_Id", "DMND_Id").items()}
    expected = {}
    for (quiz, question, language), own in grouped(rows, "RSQS_QSTN_Id", "DMND_Id", "DMML_IdLingua").items():
        everyone = quiz in attempts and answered.get((quiz, question)) == attempts[quiz]
        expected[quiz, question, language] = (least(own, "DMND_Tipo"), least(own, "LKQD_NumeroDomanda"), least(own, "DMML_Testo"), "y" if everyone else "n")
    key = ("QSTN_Id", "DMND_Id", "DMML_IdLingua")
    columns = ("DMND_Tipo", "LKQD_NumeroDomanda", "DMML_Testo")
    found = table(questionnaires.question_export(spark, folder), *key)
    assert {k: (*(r[c] for c in columns), r["mandatory"]) for k, r in found.items()} == expected
    short = table(questionnaires.numeric_text_questions(spark, folder), *key)
    assert {k: tuple(r[c] for c in columns) for k, r in short.items()} == {k: v[:3] for k, v in expected.items() if v[0] in (2, 5)}


def strip(text):
    return text and text.strip()


def test_options(extract):
    spark, folder, rows = extract
    key = ("QSTN_Id", "DMND_Id", "DMML_IdLingua")
    own = ("RSQS_QSTN_Id", "DMND_Id", "DMML_IdLingua")
    numbered = [r for r in rows if r["NumeroOpzione"] is not None]
    choices = {}
    for k, group in grouped([r for r in numbered if r["DMND_Tipo"] == 3], *own, "NumeroOpzione").items():
        text, weight = least(group, "TestoOpzione"), max(filled(group, "Peso"), default=None)
        answer = None if text is None or weight is None else f"{strip(text)}$${weight / 100!r}"
        choices[k] = (text, answer, "correct" if any(filled(group, "isCorretta")) else "wrong")
    found = table(questionnaires.choice_question_options(spark, folder), *key, "NumeroOpzione")
    assert {k: (r["TestoOpzione"], r["answer"], r["flag"]) for k, r in found.items()} == choices
    menus = {}
    for k, group in grouped([r for r in numbered if r["DMND_Tipo"] == 4], *own).items():
        options = {n: (strip(least(o, "TestoOpzione")), max(filled(o, "Peso"), default=None)) for (n,), o in grouped(group, "NumeroOpzione").items()}
        top = max((w for _, w in options.values() if w is not None), default=0) >= 100
        menus[k] = "\n".join(t if w == 0 and not top else f"{t}%{int(w)}%" for _, (t, w) in sorted(options.items()) if t is not None and w is not None)
    found = table(questionnaires.dropdown_options(spark, folder), *key)
    assert {k: r["options"] for k, r in found.items()} == menus
    ratings = {}
    for k, group in grouped([r for r in numbered if r["DMND_Tipo"] == 1], *own).items():
        texts = sorted({(r["NumeroOpzione"], r["TestoOpzione"] is not None, strip(r["TestoOpzione"]) or "") for r in group})
        ratings[k] = ("@@".join(t for _, known, t in texts if known), "@@".join(map(str, sorted(set(filled(group, "Valore"))))))
    found = table(questionnaires.rating_question_options(spark, folder), *key)
    assert {k: (r["options"], r["headers"]) for k, r in found.items()} == ratings


def test_question_payload(extract):
    spark, folder, rows = extract
    numbered = grouped([r for r in rows if r["NumeroOpzione"] is not None and r["DMND_Tipo"] in (1, 3, 4)], "RSQS_QSTN_Id", "DMND_Id", "DMML_IdLingua", "NumeroOpzione")
    found = questionnaires.question_payload(spark, folder).collect()
    sent = {(r["QSTN_Id"], int(re.search(r"_(\d+)\Z", r["question_key"])[1]), r["DMML_IdLingua"], int(re.search(r"\d+", r["param"])[0]) + 1): r for r in found}
    assert sent.keys() == numbered.keys() and len(found) == len(sent)
    names = {1: "rating_headers", 3: "choice_answers", 4: "dropdown_options"}
    for k, group in numbered.items():
        text, weight = strip(least(group, "TestoOpzione")), max(filled(group, "Peso"), default=None)
        value = text if group[0]["DMND_Tipo"] != 3 else None if text is None or weight is None else f"{text}$${weight / 100!r}"
        assert (sent[k]["endpoint"], sent[k]["value"]) == (names[group[0]["DMND_Tipo"]], value)


def test_attempts_ask_for_questions_by_the_name_that_banks_give_them(extract):
    spark, folder, rows = extract
    keys = table(questionnaires.question_keys(Source(spark, folder).qs_risposta), "DMND_Id")
    for (question,), own in grouped(rows, "DMND_Id").items():
        assert keys[question,]["question_key"] == re.sub("<[^>]*(>|$)", "", (least(own, "DMML_Testo") or "")[:20]).strip() + f"_{question}"
