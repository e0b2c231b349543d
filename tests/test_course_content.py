"""Requests for sections, modules, question banks, attempts and surveys against plain computations."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from samples import sf_dir

from trasloco.plans import  quality, questionnaires, users
from trasloco.plans.catalogue import build_categories, course_catalogue
from trasloco.plans.question_banks import build_bank_requests
from trasloco.sources.schemas import SCHEMAS, SOURCE_TABLES
from trasloco.sources.tables import Source


def without_links(text):
    return re.sub(r"<a\s.*?</a>", lambda m: "" if re.search("/modules/|/wiki/|/questionari", m[0], re.I) else m[0], text, flags=re.I | re.S)


def plain(number):
    return repr(float(number))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bank_requests(spark, folder):
    s = Source(spark, sf_dir(folder))
    categories = build_categories(s.comunita, s.ep_path)
    known, banks = {r["idnumber"] for r in categories.collect()}, defaultdict(lambda: defaultdict(list))
    for r in s.qs_risposta.collect():
        if r["QSTN_Tipo"] == 1:
            banks[r["RSQS_QSTN_Id"]][r["DMND_Id"]].append(r)
    found = defaultdict(dict)
    for r in build_bank_requests(s.qs_risposta, categories).collect():
        found[r["RSQS_QSTN_Id"]][r["param"]] = r["value"]
    assert found.keys() == banks.keys() and banks
    for bank, questions in banks.items():
        def least(rows, column):
            return min((r[column] for r in rows if r[column] is not None), default=None)
        rows = [r for q in questions.values() for r in q]
        category = least(rows, "QSGR_CMNT_Id")
        expected = {"qbankname": least(rows, "QSML_Nome"), "categoryid": str(category if category in known else 0)}
        for i, (_, question, rows) in enumerate(sorted((least(rows, "LKQD_NumeroDomanda"), q, rows) for q, rows in questions.items())):
            text, kind, chosen = least(rows, "DMML_Testo") or "", least(rows, "DMND_Tipo"), defaultdict(set)
            options = sorted({(r["NumeroOpzione"], r["TestoOpzione"], r["Peso"]) for r in rows if None not in (r["NumeroOpzione"], r["TestoOpzione"], r["Peso"])})
            fields = {"text": text, "tipo": str(kind), "name": f"{re.sub('<[^>]*(>|$)', '', text[:20]).strip()}_{question}"}
            for r in rows:
                chosen[r["RSQS_Id"]] |= {r["NumeroOpzione"]} - {None}
            if kind == 3:
                fields |= {"answers": "@@".join(f"{t}$${plain(w / 100)}" for _, t, w in options), "single": "0" if max(map(len, chosen.values())) > 1 else "1"}
            if kind == 4:
                joined = "~".join(f"%{plain(w).removesuffix('.0')}%{t}" for _, t, w in options)
                fields["answers"] = joined if "%100%" in joined else joined.replace("%0%", "")
            expected |= {f"questions[{i}][{field}]": value for field, value in fields.items()}
        assert found[bank] == expected


def answers(spark, *rows):
    """Made-up answer rows; columns that aren't given are null."""
    base = {"RSQS_Id": 1, "DMND_Id": 1, "RSQS_PRSN_Id": 5, "RSQS_QSTN_Id": 9, "QSTN_Tipo": 0, "RSQS_DataFine": "2020-01-01 00:00:00"}
    table = spark.createDataFrame([(json.dumps(base | row),) for row in rows], "line string")
    return table.select(F.from_json("line", SCHEMAS["qs_risposta"]).alias("r")).select("r.*")


def test_answers_keep_every_text(spark):
    text = {"DMND_Tipo": 5, "NumeroOpzione": None}
    table = answers(
        spark, text | {"TestoLibero": "b"}, text | {"TestoLibero": "a "}, text | {"TestoLibero": "b"}, {"DMND_Id": 2, "DMND_Tipo": 2}, {"DMND_Id": 3, "DMND_Tipo": 2, "Numero": 50},
        *({"DMND_Id": 4, "DMND_Tipo": 3, "NumeroOpzione": n, "TestoOpzione": t} for n, t in ((2, " x"), (1, "y"), (3, "x "), (None, "y"), (4, None))),
        *({"DMND_Id": 5, "DMND_Tipo": 1, "NumeroOpzione": n, "TestoOpzione": "t", "Valore": v} for n, v in ((2, 1), (1, 3), (1, 2), (1, 3), (3, None))))
    found = {r["DMND_Id"]: r["value"] for r in questionnaires.build_survey_responses(table).collect()}
    assert found == {1: "a ;;;b", 2: "", 3: "50.0", 4: "y;;;x", 5: "t@@@2;;;t@@@3;;;t@@@1"}
    assert sorted(r["answer"] for r in questionnaires.build_answer_export(table).where("DMND_Id = 1").collect()) == ["a ", "b"]


def test_empty_tables_keep_their_rows(spark, tmp_path):
    for name in SOURCE_TABLES:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = [quality.source_ingest(spark, str(tmp_path)), quality.ingest_counts(spark, str(tmp_path))]
    assert all({tuple(r) for r in found.collect()} == {(name, 0, 0, 0) for name in SOURCE_TABLES} for found in counts)
    assert {tuple(r)[1:] for r in quality.referential_check(spark, str(tmp_path)).collect()} == {(0, 0)}
    assert quality.referential_check(spark, str(tmp_path)).count() == len(quality.REFERENCES)
