"""Near copies, components, shards and vector search, compared with brute force."""

import math
import random
import re

import pytest

from trasloco.llm.components import connected_components
from trasloco.llm.exact_search import top_matches
from trasloco.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from trasloco.llm.sharding import assign_shards, slot_owners, write_shards
from pyspark.sql import functions as F


def smallest_reachable(nodes, links):
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            if (top[a], top[b]) != (low, low):
                top[a] = top[b] = low
                changed = True
    return top


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (202, 201), (201, 203), (203, 202)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in smallest_reachable({n for link in links for n in link}, links).items() if n != c}


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_near_copies_are_linked_as_by_comparing_all_pairs(spark, shingle, percent):
    rng = random.Random(shingle)
    base = [[f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(150)] for _ in range(4)]
    texts = ["", None, "two words", "Two  words", "two words more"]
    for words in base:
        for _ in range(40):  # copies with up to twelve words dropped or changed
            copy = list(words)
            for _ in range(rng.randrange(13)):
                copy[rng.randrange(len(copy))] = rng.choice(["", "new"])
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        size = min(shingle, len(words))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets = [shingles(text) for text in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= percent * len(a | b)]
    expected = smallest_reachable(range(len(texts)), links)
    found = near_duplicate_groups(docs, shingle=shingle, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(sets[i]), c, i == c) for i, c in expected.items()}


def test_odd_rows_stay_when_near_copies_go(spark, odd_docs, no_docs):
    groups = near_duplicate_groups(odd_docs)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in groups.collect()) == [(0, 0, True), (1, 1, True), (2, 2, True), (3, 3, True), (3, 3, True), (4, 4, True)]
    assert without_near_duplicates(odd_docs).columns == odd_docs.columns
    assert without_near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays_also_without_ids_and_with_repeated_ones(spark):
    one, two, three, four = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abcd")
    rows = [(1, one), (1, one), (None, one), (2, one + " more"), (None, two), (None, two), (None, two + " more"), (3, three), (3, four), (4, ""), (4, ""), (None, None)]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left if r.text not in (two, two + " more")) == [(0, ""), (1, one), (3, three), (3, four), (4, ""), (4, "")]
    assert len(left) == 7


def test_every_shard_owns_an_equal_part_and_few_slots_move():
    names = [f"s{i}" for i in range(10)]
    before, after = slot_owners(names, 1009), slot_owners(names[:-1], 1009)
    sizes = [int((before == i).sum()) for i in range(10)]
    assert max(sizes) - min(sizes) <= 1
    assert ((before != after) & (before != 9)).mean() < 0.25
    with pytest.raises(ValueError):
        slot_owners([], 11)


def test_documents_are_placed_and_written_by_shard(spark, odd_docs, no_docs, tmp_path):
    names = ["a", "b", "c"]
    placed = assign_shards(odd_docs, names).collect()
    assert len(placed) == 6 and {r.shard for r in placed} <= set(names)
    assert len({r.shard for r in placed if r.doc_id == 3}) == 1
    write_shards(odd_docs, str(tmp_path / "out"), names)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    assert assign_shards(no_docs, names).count() == 0


def best_matches(rows, k, asks):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in {(i, tuple(v)) for i, v in whole if asks(i)}:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("n", [0, 3, 400])
def test_search_finds_the_best_scores_with_ties_by_id(spark, n):
    rng = random.Random(n)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(n)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(n)]  # equal scores
    rows += [(5000, None), (5010, [None, 1.0]), (5020, [float("nan"), 1.0]), (5030, [float("inf"), 1.0]), (5040, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    exact = [(r.vec_id, r.embedding) for r in vectors.collect()]
    found = top_matches(vectors, F.col("vec_id") % 10 == 0).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == best_matches(exact, 5, lambda i: i % 10 == 0)
