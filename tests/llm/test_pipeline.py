"""All stages of the corpus pipeline on small made-up rows, odd ones included."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from trasloco.llm.secrets import find_secrets, fit_character_models, labelled_samples

#: Strings that look like keys but aren't, made up for the test.
ORDINARY = [
    "org/blog/2014/05/12/how-to-write-better-tests", "assets/img/2021/06/header-photo-1024x768", "getUserByIdAndTenantV2Handler",
    "src/main/java/com/acme/app/UserService", "test_case_1234567890_expected_output", "ISBN-978-3-16-148410-0-second-edition",
    "123e4567-e89b-12d3-a456-426614174000", "0039-02-1234567-8901234", "31415926535897932384626433832795", "MAX_CONNECTIONS_PER_HOST_LIMIT",
]
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def prose(rng, words=90):
    common = (
        "course student lesson teacher reading history question answer learning material chapter exercise language community platform connect maximum limit "
        "host person expect output service main company blog write better test header photo image asset second edition number window market planet river"
    ).split()
    return " ".join(rng.choice(common) + rng.choice(["", "s", "ing", "ed"]) for _ in range(words))


def test_ordinary_names_are_no_secrets_but_random_keys_are(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choice(CHARACTERS) for _ in range(n)) for n in (24, 32, 40) for _ in range(40)]
    texts = [(i, prose(rng)) for i in range(100)] + [(1000 + i, name) for i, name in enumerate(ORDINARY)] + [(2000 + i, f"see {key} here") for i, key in enumerate(keys)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = find_secrets(docs, fit_character_models(labelled_samples(docs.where("doc_id < 100"))))
    spotted = {r["doc_id"] for r in found.where("exists(secrets, s -> s.rank = 3)").select("doc_id").collect()}
    assert [ORDINARY[i - 1000] for i in spotted if i < 2000] == []
    assert len(spotted) >= 0.95 * len(keys)


@pytest.fixture
def corpus(spark, tmp_path):
    """A folder with documents that each stage has something to do with."""
    rng = random.Random(7)
    passage, insult = prose(rng, 60), "you stupid idiot moron "
    clean = [prose(rng) for _ in range(60)]
    toxic = [insult + prose(rng) for _ in range(30)]
    rows = [(i, text) for i, text in enumerate(clean + toxic)]
    rows += [(200, clean[0]), (201, clean[0] + " end"), (202, passage + " " + passage), (203, prose(rng) + " password = hunter22x"), (204, None), (205, ""), (206, " \t\n"), (None, prose(rng)), (207, "x " * 30_000)]
    rows += [rows[1], rows[1]]
    extra = {name: F.lit(name) for name in ("toxicity", "secrets", "document_key", "decoded", "pieces", "restored", "counts", "n")}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(extra).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i >= 60)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_all_stages_on_odd_rows(spark, corpus):
    result = corpus_pipeline.run(spark, corpus)
    rows = result.collect()
    ids = [r["doc_id"] for r in rows]
    assert set(ids) == {*range(60), None, 203, 204, 205, 206, 207} and len(ids) == len(set(ids))
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[203]["text"].endswith("[secret]") and by_id[203]["n_chars"] == len(by_id[203]["text"])
    assert all(r["restored"] for r in rows) and by_id[204]["text"] is None
    assert all(r[name] == name for r in rows for name in ("toxicity", "secrets", "document_key", "decoded", "counts", "n"))


def test_pipeline_without_documents(spark, corpus, tmp_path):
    empty = tmp_path / "empty"
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
