"""Secrets, benchmark passages and license notices, compared with plain searches."""

import re

from trasloco.llm.contamination import benchmark_overlap, contaminated, without_contaminated
from trasloco.llm.licenses import find_licenses
from trasloco.llm.secrets import KINDS, fit_character_models, find_secrets, labelled_samples, mask_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
STEMS = "account document response identif manage translat organis commun transport develop inter represent".split()
PROSE = " ".join(a + b + c for a in STEMS for b in ("", "ation", "able", "ing") for c in ("", "ness", "s", "_name", "Value"))

# All credentials below are made up for the test.
WITH_SECRETS = [
    'é token = "abcdef" and TOKEN:short, api_key=\'0123456789\'',
    "token=token:abcdefgh",
    "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15 + " AKIAAKIA" + "7" * 13,
    "x" + "0a" * 12 + "g" + "f" * 23 + " " + "e" * 24,
    "secret: " + "ab12" * 6 + "\U0001f511 passwd=zzzzzz",
    "",
    "plain words only",
]


def known_secrets(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24])


def models_from(spark):
    return fit_character_models(labelled_samples(spark.createDataFrame([(i, PROSE) for i in range(3)], "doc_id long, text string")))


def test_known_formats_are_found_as_by_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(WITH_SECRETS)), "doc_id long, text string")
    for row in find_secrets(docs, models_from(spark)).collect():
        assert [tuple(s) for s in row.secrets if s["rank"] < 3] == known_secrets(row.text)


def test_random_strings_are_told_from_identifiers(spark):
    made_up = "kX9vQ2mZ7rT4wLp8sJ3n"
    docs = spark.createDataFrame([(1, f"see {made_up} here"), (2, "internationalization_of_documentation")], "doc_id long, text string")
    rows = {r.doc_id: r.secrets for r in find_secrets(docs, models_from(spark)).collect()}
    assert [(KINDS[s["rank"]], s["start"], s["end"]) for s in rows[1]] == [("random", 4, 24)]
    assert rows[2] == []


def test_masking_keeps_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, 'say token = "' + "ab12" * 6 + '" twice'), (2, None), (3, "clean")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in mask_secrets(docs, models_from(spark)).collect()} == {1: 'say [secret]" twice', 2: None, 3: "clean"}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")


def expected_overlap(text, items):
    doc, hit, found = [w.lower() for w in words(text)], set(), set()
    for item, body in items:
        own = [w.lower() for w in words(body)]
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own and item is not None else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_benchmark_passages_are_found_as_by_comparing_all_windows(spark):
    long_item = " ".join(f"w{i}" for i in range(20))
    items = [(1, long_item), (10, "Only two"), (2, "single"), (3, None), (4, "..."), (5, long_item), (None, "no id")]
    texts = [long_item, " ".join(f"w{i}" for i in range(12)), "x " + " ".join(f"W{i}," for i in range(5, 19)) + " y", "only, TWO. only two single", "no id", None, "", "a " * 500 + "single"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (0, "another text")], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.id, r.n_words, r.n_hit, list(r.items)) for r in benchmark_overlap(docs, bench).collect())
    assert found == sorted((r.doc_id, *expected_overlap(r.text, items)) for r in docs.collect())
    kept = without_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(0, "another text"), (1, texts[1]), (4, "no id"), (7, texts[7])]
    assert benchmark_overlap(docs, bench.where("false")).where(contaminated()).count() == 0


def test_licenses_that_differ_in_one_word_keep_their_names(spark):
    texts = {
        "This work is licensed under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
        "licensed under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
        "This work is licensed under the GNU General Public License, version 3": ["GPL-3.0"],
        "This work is licensed under the GNU General Public License, version 9": ["GPL"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        "Licensed under CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "Licensed under CC BY-SA 7.0": [],
        "Licensed under CC0 1.0": ["CC0-1.0"],
        "Released under the Unlicense": ["Unlicense"],
        "Released under the BSD License": ["BSD"],
        "Licensed under the Eclipse Public License, Version 2.0": ["EPL-2.0"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.text: [x.license for x in r.licenses] for r in find_licenses(docs).collect()} == texts


def test_changed_and_plain_license_notices(spark):
    texts = ["Über: Released under the MIT License. More", "licensed under the well known apache license, version 2.0", "the terms of the license", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: [(x.license, texts[r.doc_id][x.start : x.end]) for x in r.licenses] for r in find_licenses(docs).collect()}
    assert rows == {0: [("MIT", "Released under the MIT License")], 1: [("Apache-2.0", texts[1])], 2: [], 3: [], 4: []}


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    models = models_from(spark)
    bench = spark.createDataFrame([(1, "one")], "item_id long, text string")
    for docs, n in ((odd_docs, 6), (no_docs, 0)):
        assert find_secrets(docs, models).count() == n
        assert benchmark_overlap(docs, bench).count() == n
        assert find_licenses(docs).count() == n
    assert set(fit_character_models(labelled_samples(no_docs)).ratios) == {0.0}
