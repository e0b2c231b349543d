"""The opening order of activities against a plain graph search."""

import random

import pytest
from samples import sf_dir

from trasloco.plans.completion_rules import completion_rule_order, order_activities, rules_in_loops
from trasloco.sources.tables import read_table


def search(edges):
    """(step, loop, locked) of each node, by a search from every node."""
    nodes = {n for edge in edges for n in edge}
    after = {n: {t for s, t in edges if s == n} for n in nodes}
    before = {n: {s for s, t in edges if t == n} for n in nodes}
    reach = {}
    for n in nodes:
        seen, todo = set(), list(after[n])
        while todo:
            m = todo.pop()
            if m not in seen:
                seen.add(m)
                todo += after[m]
        reach[n] = seen
    locked = {n for n in nodes if n in reach[n]} | {m for n in nodes if n in reach[n] for m in reach[n]}
    steps = {}

    def step(n):
        if n not in steps:
            steps[n] = 1 + max((step(m) for m in before[n]), default=0)
        return steps[n]

    return {n: (None if n in locked else step(n), min((m for m in reach[n] if n in reach[m]), default=None), n in locked) for n in nodes}


def rows(order):
    return {r["IdActivity"]: (r["step"], r["loop"], r["locked"]) for r in order.collect()}


def test_order_matches_a_plain_search(spark):
    rng = random.Random(3)
    edges = {(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (5, 6), (7, 7), (8, 7), (7, 9), (10, 11), (12, 11), (11, 13)}
    edges |= {(n + 1, n) for n in range(100, 106)} | {(100, 106), (20, 21), (21, 22), (20, 22)}
    edges |= {(rng.randrange(200, 240), rng.randrange(200, 240)) for _ in range(30)}
    table = spark.createDataFrame(sorted(edges), "source long, target long")
    order = order_activities(table)
    expected = search(edges)
    assert rows(order) == expected
    within = {(r["source"], r["target"]) for r in rules_in_loops(table, order).collect()}
    assert within == {(s, t) for s, t in edges if expected[s][1] is not None and expected[s][1] == expected[t][1]}


def test_graph_without_edges(spark):
    none = spark.createDataFrame([], "source long, target long")
    assert order_activities(none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_of_the_extract(spark, folder):
    rules = read_table(spark, sf_dir(folder), "ep_rule_completion").collect()
    live = {r["Id"] for r in read_table(spark, sf_dir(folder), "ep_activity").collect() if r["_Deleted"] is False}
    edges = {(r["IdSource"], r["IdDestination"]) for r in rules if r["IdSource"] in live and r["IdDestination"] in live}
    assert rows(completion_rule_order(spark, sf_dir(folder))) == search(edges)
