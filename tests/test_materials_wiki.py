"""Files, transfers, tagging, completion rules, questionnaire pages and wikis,
on small tables built here (with nulls, repeats and ties), checked against
brute-force Python."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trasloco.plans.materials import (
    build_course_tagging,
    build_dependency_edges,
    build_file_materials,
    build_file_transfer_paths,
)
from trasloco.plans.questionnaires import build_questionnaire_pages
from trasloco.sources.schemas import EXTRA_SCHEMAS


def _df(spark, name, rows):
    return spark.createDataFrame(rows, EXTRA_SCHEMAS[name])


# Made-up repository files for the test (names, GUIDs and sizes are invented).
FILES = [
    (1, 10, " Guida.pdf ", "ABCD-EF01", True, False, None, 100, "pdf"),
    (2, 10, "Slides", " 00AA-BB ", True, True, None, None, "zip"),
    (3, 20, None, None, False, False, 1, 7, None),
    (4, None, "orphan", "X", True, False, None, 5, None),
]


def test_file_materials_lowercase_and_community_totals(spark):
    got = {r.FLDS_id: r for r in build_file_materials(_df(spark, "file_disponibile", FILES)).collect()}
    assert got[1].FLDS_GUID == "abcd-ef01" and got[2].FLDS_GUID == "00aa-bb" and got[3].FLDS_GUID is None
    assert got[1].FLDS_nome == "Guida.pdf"
    sizes, counts = defaultdict(int), defaultdict(int)
    for f in FILES:
        sizes[f[1]] += f[7] or 0
        counts[f[1]] += 1
    for fid, r in got.items():
        assert (r.community_files, r.community_bytes) == (counts[r.FLDS_CMNT_id], sizes[r.FLDS_CMNT_id])


SUB_SCHEMA = "Id long, IdCommunity long, Name string, IdObjectLong long, CodeModule string"
# Made-up material items and transfers for the test.
ITEMS = [
    (100, 1, "Guida", 1, "SRVMATER"),
    (101, 1, "Guida bis", 1, "SRVMATER"),   # same file twice in one community
    (102, 2, "Guida", 1, "SRVMATER"),       # same file in another community
    (103, 1, "Quiz", 2, "SRVQUST"),         # not material
    (104, 1, "Slides", 3, "SRVMATER"),
]
TRANSFERS = [
    (7, 1, "g1", "/store/aaaaaaaaaaaaaaaaaaaa/x", "guida.pdf", None, 2),
    (5, 1, "g1", "/store/aaaaaaaaaaaaaaaaaaaa/y", "guida.pdf", None, 2),   # repeat of file 1, smaller id
    (9, 2, "g2", "/store/b/", "quiz.pdf", None, 2),
    (8, 3, "g3", "/store/aaaaaaaaaaaaaaaaaaaa/z", "guida.pdf", None, 2),   # same name as file 1 in community 1
    (6, 4, "g4", None, "lost.pdf", None, 1),                                 # file without item
]


def test_file_transfer_paths_against_brute_force(spark):
    items = spark.createDataFrame(ITEMS, SUB_SCHEMA)
    got = build_file_transfer_paths(_df(spark, "file_transfer", TRANSFERS), items).collect()
    best = {}
    for t in TRANSFERS:
        for i in ITEMS:
            if i[4] == "SRVMATER" and i[3] == t[1]:
                key = (i[1], t[4])
                cand = (t[0], i[0], t[3])
                best[key] = min(best.get(key, cand), cand)
    prefixes = defaultdict(int)
    for v in best.values():
        prefixes[v[2][:20] if v[2] is not None else None] += 1
    expected = {k: (v[0] // 1, v[1], v[2], prefixes[v[2][:20]]) for k, v in best.items()}
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.IdCommunity, r.Filename)]
        assert (r.IdItem, r.Path, r.prefix_rows) == e[1:]
        assert r.path_prefix == r.Path[:20]


def test_course_tagging_lists_each_course_with_a_folder_once(spark):
    courses = spark.createDataFrame(
        [(1, 5, 1005), (1, 0, 1000), (2, 7, 0), (3, 8, None), (4, 9, 4009)],
        "IdCommunity long, Id_Path long, target_id long")
    folders = _df(spark, "material_folder", [(1005, "/a"), (1005, "/a"), (0, "/zero"), (4010, "/other")])
    got = [tuple(r) for r in build_course_tagging(courses, folders).collect()]
    assert got == [(1005, 1, 5, 6)]


def test_dependency_edges_need_both_ends_migrated(spark):
    rules = _df(spark, "ep_rule_completion", [(1, 10, 11), (1, 11, 12), (1, 12, 13), (2, 14, 10), (2, 10, 10)])
    migrated = spark.createDataFrame(
        [(10, 500, "resource"), (10, 400, "quiz"), (11, 0, None), (12, 600, "resource"),
         (13, None, None), (14, 700, "questionnaire"), (13, 0, "quiz")],
        "IdActivity long, target_id long, module string")
    got = sorted(tuple(r) for r in build_dependency_edges(rules, migrated).collect())
    assert got == [(2, 10, 10, 400, "quiz", 400, "quiz"), (2, 14, 10, 700, "questionnaire", 400, "quiz")]


def test_questionnaire_pages_joined_in_page_order(spark):
    versions = _df(spark, "qs_questionario_multilingua", [(31, 3, 1), (32, 3, 2), (41, 4, 1)])
    pages = _df(spark, "qs_questionario_pagina", [
        (1, 31, 2, "Seconda"), (2, 31, 1, " Prima "), (3, 31, 3, None), (4, 32, 1, "First"),
        (5, 99, 1, "no version")])
    got = {r.QSML_Id: (r.QSML_QSTN_Id, r.pages, r.page_count) for r in build_questionnaire_pages(pages, versions).collect()}
    assert got == {31: (3, "Prima@@Seconda@@", 3), 32: (3, "First", 1)}


T0 = datetime(2015, 3, 1, 10, 0, 0)
T1 = datetime(2015, 3, 2, 10, 0, 0)
T2 = datetime(2015, 3, 3, 10, 0, 0)
E0, E1, E2 = 1425204000, 1425290400, 1425376800

# Made-up wiki rows for the test: two sections (one deleted), a default
# section, topics with a repository link, and versions out of order.
WIKI = [("W1", "  Wiki uno ", 1), ("w2", "Wiki due", 2), ("w3", "Senza corso", 3)]   # ids compare in lower case
SECTIONS = [
    ("s1", "w1", " Beta ", T0, 7, False, False, "Descr beta"),
    ("s2", "w1", "Alfa", T1, 8, False, True, None),
    ("s3", "w1", "Cancellata", T0, 7, True, False, "x"),
    ("s4", "w1", "Zeta", T0, 99, False, False, "autore senza account"),
    ("s5", "w2", "Unica", T0, 99, False, False, "d"),
]
LINK = 'https://old.example.invalid/Modules/Repository/View.aspx?idFile=55&amp;idCommunity=1'
TOPICS = [
    ("t1", "s1", "Secondo", f'<p>vedi <a href="{LINK}">file</a> e <a href="https://x.invalid/">altro</a></p>', T1, 7, False),
    ("t2", "s1", "Primo", "testo", T0, 8, False),
    ("t3", "s1", "Tolto", "x", T0, 8, True),
]
HISTORY = [
    ("h2", "t1", "v2", f'<a href="{LINK}">nuovo</a>', T2, 7, False),
    ("h1", "t1", "v1", "vecchio", T0, 8, False),
    ("h3", "t1", "v3", "cancellata", T1, 8, True),
]


def _wiki_inputs(spark):
    return (_df(spark, "wiki", WIKI), _df(spark, "wiki_sezione", SECTIONS), _df(spark, "wiki_topic", TOPICS),
            _df(spark, "wiki_topichistory", HISTORY))


# Made-up section texts for the test: every link route, quoting styles,
# repeated and zero file ids, a link of no route and a null text.
SECTION_TEXTS = [
    (1, 10, '<p>Intro <a href="https://old.invalid/Wiki/Page.aspx?id=3">wiki</a> and '
            '<a href="https://old.invalid/Modules/Scorm/GenericPlayerInline.aspx?fileId=77&amp;x=1">pkg</a> '
            "<a href='https://old.invalid/Modules/Repository/View.aspx?idFile=78'>doc</a> "
            '<a href="https://old.invalid/Modules/Repository/View.aspx?idFile=77">again</a></p>'),
    (2, 10, '<a href="https://old.invalid/questionari/Q.aspx?q=ABC%3D&amp;lang=1">quiz</a> '
            '<a href="https://old.invalid/modules/communitydiary/D.aspx?c=10">diary</a> '
            '<a href="https://elsewhere.invalid/x">keep</a> "quoted"'),
    (3, 20, '<a href="https://old.invalid/Modules/File.repository.aspx?FileID=0">zero</a>'
            '<a href="https://old.invalid/Modules/ScormPlayerLoader.aspx?FileID=91">old player</a>'
            '<a name="top">no address</a>'),
    (4, 20, None),
]


def test_section_links_are_routed_and_removed(spark):
    from trasloco.plans.layout import build_embedded_materials, summary_parts

    df = spark.createDataFrame(SECTION_TEXTS, "Id long, IdCommunity long, text string")
    got = {r.Id: r for r in summary_parts(df, "text").collect()}
    assert got[1].files == [77, 78] and got[1].questionnaires == [] and not got[1].all_files
    assert got[1].summary == "<p>Intro  and   </p>"
    assert got[2].files == [] and got[2].questionnaires == ["ABC%3D"] and got[2].all_files
    assert got[2].summary == "  <a href='https://elsewhere.invalid/x'>keep</a> 'quoted'"
    assert got[3].files == [91] and got[3].summary == "<a name='top'>no address</a>"
    assert got[4].files == [] and got[4].summary is None and not got[4].all_files

    summaries = summary_parts(df, "text").withColumn("kind", F.lit("section"))
    files = spark.createDataFrame([(77, 10), (78, 10), (79, 10), (91, 20), (92, 20)], "FLDS_id long, FLDS_CMNT_id long")
    emb = sorted(tuple(r) for r in build_embedded_materials(summaries, files).select(
        "Id", "file_id", "via").collect())
    # section 2 links to the diary: every file of community 10; 78 appears once
    assert emb == [(1, 77, "link"), (1, 78, "link"), (2, 77, "diary"), (2, 78, "diary"), (2, 79, "diary"),
                   (3, 91, "link")]


def _python_routes(html):
    """Brute-force routing with the standard-library HTML parser."""
    from html.parser import HTMLParser
    from urllib.parse import parse_qsl, urlsplit

    hrefs = []

    class P(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                for k, v in attrs:
                    if k == "href" and v is not None:
                        hrefs.append(v)
                        break

    if html is not None:
        P(convert_charrefs=True).feed(html)
    files, tokens, diary = [], [], False
    for h in hrefs:
        if "/Wiki/" in h or "/wiki/" in h:
            continue
        if "/questionari" in h:
            q = urlsplit(h).query
            t = q.split("&")[0].split("=", 1)[1] if "=" in q.split("&")[0] else ""
            if t and t not in tokens:
                tokens.append(t)
        elif "/modules/communitydiary" in h:
            diary = True
        elif "/Modules/" in h:
            params = dict(parse_qsl(urlsplit(h).query, keep_blank_values=True))
            name = ("fileId" if "GenericPlayerInline" in h else
                    "FileID" if ("ScormPlayerLoader" in h or "File.repository" in h) else "idFile")
            v = params.get(name, "")
            if v.isdigit() and int(v) != 0 and int(v) not in files:
                files.append(int(v))
    return files, tokens, diary


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_diary_programme_links_match_brute_force(spark, sample):
    from samples import sf_dir
    from trasloco.plans.layout import summary_parts
    from trasloco.sources.tables import Source

    o = Source(spark, sf_dir(sample)).orario.select("ORRI_id", "PREV_ProgrammaSvolto")
    rows = summary_parts(o, "PREV_ProgrammaSvolto").collect()
    assert rows
    for r in rows:
        files, tokens, diary = _python_routes(r.PREV_ProgrammaSvolto)
        assert (list(r.files), list(r.questionnaires), r.all_files) == (files, tokens, diary), r.ORRI_id


def test_items_land_on_the_last_subsection_below_their_order(spark):
    from trasloco.plans.layout import build_placement

    sections = spark.createDataFrame([(1, 10, 100, "U", "d", 0)],
                                     "Id long, IdCommunity long, IdPath long, Name string, Description string, DisplayOrder int")
    subsections = spark.createDataFrame([(20, 1, 10, 100, "S3", 3), (21, 1, 10, 100, "S7", 7)],
                                        "Id long, Id_section long, IdCommunity long, IdPath long, Name string, DisplayOrder int")
    modules = spark.createDataFrame([(100 + o, 1, 100, o) for o in (0, 1, 3, 5, 9)],
                                    "Id long, IdUnit long, IdPath long, ActivityOrder int")
    got = {r.Id: (r.slot, r.header_id, r.is_subsection) for r in build_placement(sections, subsections, modules).collect()}
    # slots: the section 1, subsection at order 3 is 2, at order 7 is 3; order 3 itself stays before S3
    assert got == {100: (1, 1, False), 101: (1, 1, False), 103: (1, 1, False), 105: (2, 20, True), 109: (3, 21, True)}


def test_material_items_of_package_files_route_to_packages(spark):
    from trasloco.plans.layout import build_module_routing
    from trasloco.sources.schemas import SCHEMAS

    modules = spark.createDataFrame(
        [(1, 9, 90, "SRVMATER", 501), (2, 9, 90, "SRVMATER", 502), (3, 9, 90, "SRVMATER", 503),
         (4, 9, 90, "SRVQUST", 7), (5, 9, 90, "SRVWIKI", 0)],
        "Id long, IdPath long, IdCommunity long, CodeModule string, IdObjectLong long")
    qs = spark.createDataFrame([], SCHEMAS["qs_risposta"])
    files = _df(spark, "file_disponibile", [(501, 90, "a", "G", True, True, None, 1, None),
                                            (502, 90, "b", "H", True, False, None, 1, None),
                                            (502, 90, "b", "H", True, None, None, 1, None)])  # repeated id
    with_files = {r.Id: r.kind for r in build_module_routing(modules, qs, files).collect()}
    assert with_files == {1: "package", 2: "resource", 3: "resource", 4: None, 5: None}
    without = {r.Id: r.kind for r in build_module_routing(modules, qs).collect()}
    assert without == {1: "resource", 2: "resource", 3: "resource", 4: None, 5: None}
