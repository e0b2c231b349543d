"""Operators checked against brute-force versions on small rows built here,
with a hot key holding most rows, nulls and ties."""

import random

import pandas as pd
from pyspark.sql import functions as F
from trasloco.operators.dedup import keep_max, keep_min
from trasloco.operators.chains import chain_sums
from trasloco.operators.numbering import row_index, with_blocks
from trasloco.operators.outbox import outbox


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 20)  # key 1 is hot
        ts = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        out.append((i, key, ts, f"v{rnd.randint(0, 9)}"))
    return out


def test_keep_max_matches_sort_and_take_first(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, ts long, v string")
    got = {r["k"]: r["id"] for r in keep_max(df, ["k"], [F.col("ts"), -F.col("id")]).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "k", "ts", "v"])
    pdf["ts_key"] = pdf["ts"].fillna(-1)
    best = pdf.sort_values(["k", "ts_key", "id"], ascending=[True, False, True]).groupby("k").head(1)
    assert got == dict(zip(best["k"], best["id"]))


def test_keep_min_with_null_order_values(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 3, "b"), (2, 5, "c")], "k int, o int, v string")
    got = {r["k"]: r["v"] for r in keep_min(df, ["k"], [F.col("o")]).collect()}
    assert got == {1: "a", 2: "c"}


def test_row_index_matches_brute_force(spark):
    rows = _rows(900)
    df = spark.createDataFrame(rows, "id long, k long, ts long, v string")
    got = row_index(df, ["k"], ["ts", "id"], "n").select("id", "n").toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "k", "ts", "v"])
    pdf["tsn"] = pdf["ts"].isna()
    pdf = pdf.sort_values(["k", "tsn", "ts", "id"], ascending=[True, False, True, True])
    pdf["n"] = pdf.groupby("k").cumcount()
    merged = got.merge(pdf[["id", "n"]], on="id", suffixes=("", "_exp"))
    assert len(merged) == len(rows)
    assert (merged["n"] == merged["n_exp"]).all()


def test_global_blocks_cover_every_row(spark):
    df = spark.range(0, 1234).withColumn("name", F.format_string("u%05d", (F.col("id") * 7919) % 1234))
    b = with_blocks(df, [], ["name", "id"], 100, "block_id", "idx").toPandas()
    assert len(b) == 1234
    assert b.groupby("block_id").size().max() == 100
    assert sorted(zip(b.block_id, b.idx)) == [(i // 100, i % 100) for i in range(1234)]
    ordered = b.sort_values(["block_id", "idx"])["name"].tolist()
    assert ordered == sorted(ordered)


def test_outbox_params(spark):
    df = spark.createDataFrame([(0, 0, "a", None), (0, 1, "b", "x")], "block_id int, idx int, u string, f string")
    rows = outbox(df, "ep", "users", "block_id", "idx", {"username": F.col("u"), "first": F.coalesce("f", F.lit(""))})
    got = sorted((r.endpoint, r.block_id, r.param, r.value) for r in rows.collect())
    assert got == [("ep", 0, "users[0][first]", ""), ("ep", 0, "users[0][username]", "a"),
                   ("ep", 0, "users[1][first]", "x"), ("ep", 0, "users[1][username]", "b")]


def test_size_estimates_stay_small_on_long_chains(spark):
    links = spark.range(300).selectExpr("id AS node", "nullif(id + 1, 300) AS next", "1 AS steps")
    found = chain_sums(links, ["steps"])
    assert found.where("steps != 300 - node").count() == 0
    assert found.count() == 300
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000
