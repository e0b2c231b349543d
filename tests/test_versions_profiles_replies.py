"""Category tree, wiki versions, profiles, quiz draws and replies against plain computations."""

import json
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from samples import sf_dir

from trasloco.plans.catalogue import build_category_plan, build_categories, build_display_order
from trasloco.plans.profiles import extract_profile, merge_summaries, profile, summarise
from trasloco.plans.quiz_draw import draw_questions, short_libraries
from trasloco.plans.replies import build_request_outcomes, created_ids, requests_to_repeat
from trasloco.plans.wiki_versions import build_version_changes, common_lines
from trasloco.sources.schemas import WIKI_VERSIONS
from trasloco.sources.tables import Source, read_table, table_path


def walk(parents, names):
    """(level, position, below) of every node, by walking the tree; nodes in or behind a loop go to the top."""
    def rooted(node):
        seen = set()
        while parents.get(node) in names and node not in seen:
            seen.add(node)
            node = parents[node]
        return node not in seen

    children, found, place = defaultdict(list), {}, 0
    for node in sorted(names, key=lambda n: (names[n], n)):
        children[parents.get(node) if rooted(node) and parents.get(node) in names else None].append(node)
    todo = [(node, 1) for node in reversed(children[None])]
    path = []
    while todo:
        node, level = todo.pop()
        if node is None:
            done = path.pop()
            found[done] = (*found[done][:2], place - found[done][1])
            continue
        place += 1
        found[node] = (level, place, 0)
        path.append(node)
        todo += [(None, 0)] + [(child, level + 1) for child in reversed(children[node])]
    return found


def test_display_order_of_made_up_trees(spark):
    rng = random.Random(8)
    parents = {n: rng.randrange(n) for n in range(1, 60)} | {n: n - 1 for n in range(60, 180)} | {200: 201, 201: 202, 202: 200, 203: 200, 204: 204, 205: 999}
    names = {n: rng.choice(["Zona", "area", "Àrea", "𝒳", "ﬁ"]) for n in parents}
    table = spark.createDataFrame([(n, p, names[n]) for n, p in parents.items()], "idnumber long, parent long, name string")
    found = {r["idnumber"]: (r["level"], r["position"], r["below"]) for r in build_display_order(table).collect()}
    assert found == walk(parents, names)
    assert build_display_order(table.limit(0)).count() == 0


def test_display_order_of_the_extract(spark):
    s = Source(spark, sf_dir("odd"))
    categories = build_categories(s.comunita, s.ep_path)
    plan = build_category_plan(categories).collect()
    found = {r["idnumber"]: (r["level"], r["position"], r["below"]) for r in build_display_order(categories).collect()}
    assert found == walk({r["idnumber"]: r["parent_idnumber"] for r in plan}, {r["idnumber"]: r["name"] for r in plan})


def lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_lines_match_the_full_table():
    rng = random.Random(9)
    for _ in range(300):
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(2))
        assert common_lines(a, b) == lcs(a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_version_changes_of_the_extract(spark, folder):
    versions = spark.read.schema(WIKI_VERSIONS).parquet(table_path(sf_dir(folder), "wiki_topichistory"))
    topics, expected = defaultdict(list), {}
    for r in versions.collect():
        if (r["WKTH_isDeleted"], r["WKTP_isDeleted"], r["WKSZ_isDeleted"]) == (False, False, False):
            topics[r["WKTH_WKTP_id"]].append(r)
    for rows in topics.values():
        old = []
        for n, r in enumerate(sorted(rows, key=lambda r: (r["WKTH_dataModifica"], r["WKTH_id"])), 1):
            lines = r["WKTH_contenuto"].split("\n") if r["WKTH_contenuto"] else []
            same = lcs(old, lines) if n > 1 else 0
            added, removed = len(lines) - same, len(old) - same
            expected[r["WKTH_id"]] = (r["WKTH_WKTP_id"], r["WIKI_CMNT_id"], n, added, removed, n == 1 or added + removed > 0)
            old = lines
    assert {r["WKTH_id"]: tuple(r)[1:] for r in build_version_changes(versions).collect()} == expected


def assert_close(found, rows, columns):
    for r in found:
        values = [row[columns.index(r["column"])] for row in rows]
        filled = [v for v in values if v is not None]
        assert (r["rows"], r["nulls"]) == (len(values), len(values) - len(filled))
        assert abs(r["distinct"] - len(set(filled))) <= 0.05 * len(set(filled))
        if filled and isinstance(filled[0], (int, float)) and not isinstance(filled[0], bool):
            assert sum(v < r["median"] for v in filled) <= 0.51 * len(filled) >= sum(v > r["median"] for v in filled)
        else:
            assert r["median"] is None


def test_merged_profile_describes_the_whole_table(spark):
    table = read_table(spark, sf_dir("sf0.01"), "ep_stat")
    parts = [summarise(table.where(f"Id % 3 = {i}"), "ep_stat") for i in range(3)] + [summarise(table.limit(0), "ep_stat")]
    found = profile(merge_summaries(*parts)).collect()
    assert len(found) == len(table.columns)
    assert_close(found, table.collect(), table.columns)


def test_profile_of_the_extract(spark):
    found = extract_profile(spark, sf_dir("odd")).collect()
    for name in ("persona", "qs_risposta", "orario"):
        table = read_table(spark, sf_dir("odd"), name)
        rows = [r for r in found if r["table"] == name]
        assert [r["column"] for r in rows] == table.columns
        assert_close(rows, table.collect(), table.columns)
    empty = profile(summarise(read_table(spark, sf_dir("odd"), "persona").limit(0), "persona")).collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0.0, None)}


def test_drawn_questions(spark):
    settings = spark.createDataFrame([(q, 1, 3) for q in range(400)] + [(1, 2, 5), (2, 3, 4)], "LKQL_QSTN_Id long, LKQL_LIBRERIA_Id long, maxquestions long")
    questions = spark.createDataFrame([(1, n) for n in range(10)] + [(2, 7), (2, 8)], "LKQL_LIBRERIA_Id long, DMND_Id long")
    draw = [{tuple(r) for r in draw_questions(settings.repartition(n), questions.repartition(n), seed).collect()} for n, seed in ((1, 0), (5, 0), (3, 1))]
    assert draw[0] == draw[1] != draw[2]
    picked = defaultdict(set)
    for quiz, library, question, _ in draw[0]:
        picked[quiz, library].add(question)
    assert picked.pop((1, 2)) == {7, 8} and len(picked) == 400 and {len(p) for p in picked.values()} == {3}
    # 400 draws of 3 in 10: each question comes about 120 times, with a deviation of 9
    assert all(80 < sum(question in p for p in picked.values()) < 160 for question in range(10))
    assert {(r["LKQL_LIBRERIA_Id"], r["questions"]) for r in short_libraries(settings, questions).collect()} == {(2, 2), (3, 0)}


def test_outcomes_of_made_up_replies(spark):
    error = '{"exception": "e", "errorcode": "a\\u00e8\\n", "message": 5}'
    bodies = {
        "done": ["null", "[]", " {} ", '"x"', "1e5", '{"exception": null}', '{"a": {"exception": 1}}', '{"Exception": 1}', '{"a": 1, "a": 2}', "9" * 5000],
        "error": [error, '{"exception": false}', '{"exception": "\\ud800", "message": "\\ud800"}'],
        "unreadable": [None, "", "  ", "{", "{} x", "1,2", "NaN", "[1,]", "01", "{'a': 1}", "<html>", '"a\nb"', "[" * 100_000],
    }
    rows = [(i, i, "f", datetime(2020, 1, 1), body, kind) for i, (kind, body) in enumerate((k, b) for k, all_ in bodies.items() for b in all_)]
    rows += [(100, 0, "f", datetime(2019, 1, 1), error, ""), (101, 1, "f", datetime(2020, 1, 1), error, ""), (102, 1, "g", datetime(2020, 1, 1), "[]", "")]
    replies = spark.createDataFrame([r[:5] for r in rows], "RISP_id long, RISP_richiesta long, RISP_funzione string, RISP_data timestamp_ntz, RISP_corpo string")
    found = {(r["RISP_funzione"], r["RISP_richiesta"]): r for r in build_request_outcomes(replies).collect()}
    expected = {("f", i): kind for i, _, _, _, _, kind in rows if kind} | {("f", 1): "error", ("g", 1): "done"}
    assert {key: r["outcome"] for key, r in found.items()} == expected
    assert (found["f", 1]["errorcode"], found["f", 1]["message"], found["f", 1]["replies"]) == ("aè\n", None, 2) and found["f", 0]["replies"] == 2


def test_replies_of_the_extract(spark):
    replies = read_table(spark, sf_dir("sf0.01"), "risposta_servizio")
    outcomes = build_request_outcomes(replies)
    assert outcomes.agg(F.sum("replies")).first()[0] == replies.count()
    last = {}
    for r in sorted(replies.collect(), key=lambda r: (r["RISP_data"], r["RISP_id"])):
        last[r["RISP_funzione"], r["RISP_richiesta"]] = r["RISP_corpo"]
    expected = set()
    for (endpoint, request), body in last.items():
        try:
            reply = json.loads(body or "")
        except ValueError:
            continue
        made = [reply] if isinstance(reply, dict) else reply or []
        expected |= {(endpoint, request, i, m.get("id", m.get("moduleid")), m.get("username", m.get("shortname"))) for i, m in enumerate(made) if "id" in m or "moduleid" in m}
    assert {tuple(r) for r in created_ids(replies).collect()} == expected and expected
    assert requests_to_repeat(outcomes).count() == outcomes.where("outcome IN ('error', 'unreadable')").count()
