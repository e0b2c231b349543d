"""The threshold table, the filter audit and the whitening against plain computations on small made-up rows."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trasloco.llm import filter_audit, quality_rules, whitening

WORD = r"[^\x20\x09-\x0D]+"
LINE = "il corso di storia è aperto a tutti gli iscritti"
TEXTS = [
    None, "", " \t\n\x0b", "one", "a b", "a b c", "a b c a b c", "x x x x x", "a b c d\na b c d\n\n \na b c d", LINE + "\n" + LINE,
    "the cat the cat the dog " * 30, "a b & c|d 𝒳𝒳 𝒳𝒳 𝒳𝒳 𝒳𝒳", " ".join(f"w{i}" for i in range(70)), "WIR SIND LAUT!!! " * 20,
    "the " + " ".join(f"und{i % 49} der" for i in range(3000)), "# " * 60,
]


def plain_counts(text):
    words = re.findall(WORD, text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_match_a_plain_scan(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: tuple(r["counts"])[:5] for r in quality_rules.text_counts(rows).collect()}
    assert found == {i: plain_counts(text) for i, text in enumerate(TEXTS)}


def test_rules_name_what_is_wrong(spark):
    prose = " ".join(f"la lezione{i} di storia" for i in range(30))
    texts = [prose, prose.replace(" ", " & "), "\n".join([prose] * 5), prose.replace(" di ", " ").replace("la ", ""), ""]
    rows = quality_rules.text_counts(spark.createDataFrame(list(enumerate(texts)), "id int, text string"))
    found = {r["id"]: r["broken"] for r in rows.select("id", quality_rules.broken_rules().alias("broken")).collect()}
    assert found == {0: [], 1: ["symbols", "words_with_letters"], 2: ["repeated_lines"], 3: ["stop_words"], 4: []}
    assert rows.select(quality_rules.broken_rules([]).alias("b")).first()["b"] == []


def test_counts_keep_other_columns_and_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumns({name: F.lit(name) for name in ("row", "words", "runs", "counts", "n_words")})
    counted = quality_rules.text_counts(docs)
    assert sorted(counted.columns) == sorted(docs.columns) and counted.count() == docs.count()
    assert {tuple(r) for r in counted.select("row", "words", "runs", "n_words").collect()} == {("row", "words", "runs", "n_words")}
    assert quality_rules.text_counts(no_docs).count() == 0


def audit(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good int, toxic int")
    flags = filter_audit.failure_flags(docs, filter_audit.text_failures(F.coalesce("text", F.lit(""))), F.coalesce("source", F.lit("")))
    marks = docs.groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    flags = flags.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).repartition(3)
    found = filter_audit.audit_orders(filter_audit.failure_counts(flags), "ABCDE").collect()
    result = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found}
    assert len(result) == len(found)
    return result


def run_filters(rows):
    """The same counts, by running the filters over the documents in every order."""
    first, parts, result = {}, {}, {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source, good, toxic in rows:
        text = text or ""
        words = re.findall(WORD, text)
        fails = (len(words) < 200, 2 * len(set(words)) < len(words), 50 * len(re.findall("[A-Z]", text)) > len(text), bool(re.search(r"[#$%&*|]", text)), first[text] < doc_id)
        parts.setdefault(source or "", []).append(({f for f, failed in zip("ABCDE", fails) if failed}, good, toxic))
    for part, docs in parts.items():
        removed_in_all = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                redundant = sum(f in d[0] for d in docs) - len(gone)
                left = [d for d in left if f not in d[0]]
                removed_in_all[f] += len(gone)
                result[part, "".join(order), step] = len(left), len(gone), redundant, sum(d[0] == {f} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)
        for (name, order, step), counts in result.items():
            if name == part:
                result[name, order, step] = counts[:6] + (removed_in_all[order[step - 1]],)
    return result


def test_audit_matches_filters_run_in_every_order(spark):
    long = " ".join(f"parola{i}" for i in range(210))
    texts = [None, "", "short", long, long + " #", long.upper(), "a b " * 120, "A & B " * 120, long, long, "short"]
    rows = [(i, texts[i % len(texts)], [None, "", "x", "y"][i % 4], int(i % 3 == 0), int(i % 5 == 0)) for i in range(90)]
    assert audit(spark, rows) == run_filters(rows)


def test_audit_of_repeated_and_unnamed_rows(spark):
    rows = [(1, "t", "a", 0, 0), (1, "t", "a", 0, 0), (None, "t", "b", 0, 0), (None, "u", "b", 0, 0)]
    found = audit(spark, rows)
    assert found["a", "EABCD", 1][:2] == (1, 1) and found["b", "EABCD", 1][:2] == (1, 1)
    assert audit(spark, []) == {}


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 3 + 1e-9, 1, 0], [1 + 1e-12, 1, 1, 1], np.geomspace(1, 1e-9, 40), [0, 0], [7], []])
def test_eigenvectors_are_right_beyond_double_precision(values):
    values = np.array(values, np.longdouble)
    one = np.eye(len(values))
    q = np.linalg.qr(np.random.default_rng(1).normal(size=one.shape))[0].astype(np.longdouble)
    for _ in range(3):
        q = q + q @ (one - q.T @ q) / 2
    matrix = q @ np.diag(values) @ q.T
    found, x = whitening.eigenvectors((matrix + matrix.T) / 2)
    size = values.max(initial=1)
    assert np.abs(found - np.sort(values)[::-1]).max(initial=0) < 1e-16 * size
    assert np.abs(x.T @ x - one).max(initial=0) < 1e-16 and np.abs(matrix @ x - x * found).max(initial=0) < 1e-16 * size


def test_whitened_vectors_match_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 40).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [1.0, None]), (902, [float("inf")] * 6)]
    vectors = whitening.rounded_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5))
    model = whitening.fit_whitening(vectors, 4)
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(vectors, model).collect()}
    x = np.floor(64 * data.astype(np.float64))
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (centred @ directions / np.sqrt(values))[:, ::-1]
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).astype(int)
    assert len(found) == 300 * 4
    for (i, component), row in found.items():
        assert abs(abs(row["whitened"]) - abs(expected[i, component - 1])) < 1e-9 and row["deviation"] == exact[i] and row["n"] == 300
        assert abs(row["explained"] - values[-component] / values.sum()) < 1e-12
    assert whitening.identity_error(vectors, model) < 1e-12


def test_whitening_of_odd_vectors(spark):
    def components(rows):
        vectors = whitening.rounded_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        return whitening.whiten(vectors, whitening.fit_whitening(vectors)).count()

    assert components([]) == components([(1, None)]) == components([(1, [1.0, 2.0])]) == components([(1, [3.0]), (2, [3.0])]) == 0
    # equal vectors, a shorter one and one without id: they differ in one dimension
    assert components([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0])]) == 3
