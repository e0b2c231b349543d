"""Trained models on held-out rows, and the piece coder against the tokenizer's own library."""

import os
import random

import numpy as np
import pytest

from trasloco.llm.languages import detect_languages, fit_languages
from trasloco.llm.pieces import MODEL, PieceCoder, decode_pieces, default_vocabulary, encode_texts
from trasloco.llm.quality import fit_quality, score_quality, word_buckets
from trasloco.llm.toxicity import WordScores, fit_toxicity, score_toxicity

SYLLABLES = {"aa": "ba na ri to lu ke mo sa".split(), "bb": "schu ör gen ück cht ei zpf ß".split()}


def prose(rng, kind="aa", words=60):
    """Invented words of a language."""
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(1)
    kinds = ["aa", "bb"] * 40
    model = fit_languages([prose(rng, kind) for kind in kinds], kinds)
    docs = spark.createDataFrame([(i, prose(rng, kind)) for i, kind in enumerate(kinds)] + [(100, None), (101, "12 !?"), (102, "bana rito " * 30_000)], "doc_id long, text string")
    found = {r.doc_id: r.language for r in detect_languages(docs, model).collect()}
    assert np.mean([found[i].name == kind for i, kind in enumerate(kinds)]) >= 0.95
    assert [found[100].name, found[101].name, found[102].name] == ["und", "und", "aa"]
    assert all(0 <= x.chance <= 1 for x in found.values())
    assert detect_languages(odd_docs, model).count() == 6 and detect_languages(no_docs, model).count() == 0
    assert {r.language.name for r in detect_languages(odd_docs, fit_languages([], [])).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(2)
    insults = ["zwergkopf", "plumpsack", "dummbeutel"]  # made up for the test

    def text(toxic):
        words = prose(rng).split()
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(insults)
        return " ".join(words)

    labels = np.array([True, False, False] * 60)
    model = fit_toxicity([text(label) for label in labels], labels)
    docs = spark.createDataFrame([(i, text(label)) for i, label in enumerate(labels.tolist())], "doc_id long, text string")
    found = {r.doc_id: r.toxicity >= 0.5 for r in score_toxicity(docs, model).collect()}
    assert np.mean([found[i] == label for i, label in enumerate(labels.tolist())]) >= 0.97
    plain, dotted, longer, inserted, clean = WordScores(model).highest(["zwergkopf", "z.w.e.r.g-k.o.p.f", "zwergkoopf", "dummbexutel", "banarito"])[:, 0]
    assert dotted == plain > 0.5 and longer > 0.3 and inserted > 0.1 and clean == 0
    assert score_toxicity(odd_docs, model).where("toxicity < 0.5").count() == 6 and score_toxicity(no_docs, model).count() == 0
    assert score_toxicity(odd_docs, fit_toxicity([], np.zeros(0, bool))).where("toxicity between 0 and 1").count() == 6


def insulting_model(rng):
    """A model of texts with short insults, and a function that puts words into a clean text."""
    insults = ["idiot", "moron", "loser", "clown", "trash"]

    def text(words):
        clean = prose(rng).split()
        for place, word in zip(rng.sample(range(60), len(words)), words, strict=True):
            clean[place] = word
        return " ".join(clean)

    labels = np.array([True, False, False] * 60)
    return fit_toxicity([text(rng.sample(insults, 3) if label else []) for label in labels], labels), insults, text


def test_insults_with_one_wrong_character_are_found(spark):
    rng = random.Random(5)
    model, insults, text = insulting_model(rng)
    # Deliberately misspelled insults, made up for the test.
    inserted = [word[:i] + "x" + word[i:] for word in insults for i in range(1, 5)]
    replaced = [word[:i] + sign + word[i + 1 :] for word in insults for i in range(1, 4) for sign in "x0*"]
    assert WordScores(model).highest(inserted + replaced)[:, 0].min() > 1
    assert WordScores(model).highest(["banarito", "lose,", "'rash'", "idiomatic"])[:, 0].max() < 0.5
    texts = [text(rng.sample(words, 3)) for words in (inserted, replaced) for _ in range(10)] + [text([]) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in score_toxicity(docs, model).where("toxicity >= 0.5").collect()}
    assert found >= set(range(20)) and len(found) <= 28


def test_insults_with_spaces_between_their_letters_are_found(spark):
    rng = random.Random(6)
    model, insults, text = insulting_model(rng)
    # Insults spelled out letter by letter, made up for the test.
    forms = [" ".join, "  ".join, ". ".join, lambda word: "a " + " ".join(word)]
    texts = [text([form(word) for word in rng.sample(insults, 3)]) for form in forms for _ in range(5)] + [text(["i d i o t l o s e r"]), text(["a b c", "x y z"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in score_toxicity(docs, model).where("toxicity >= 0.5").collect()} == set(range(21))


def test_quality_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(3)
    text = lambda good: prose(rng) if good else " ".join(w + rng.choice(["!!", "$$$", "%%"]) for w in prose(rng).split())
    labels = np.array([1, 1, 0] * 60)
    numbered = word_buckets(spark.createDataFrame([(i, text(label)) for i, label in enumerate(labels.tolist())], "doc_id long, text string")).orderBy("doc_id")
    model = fit_quality([np.array(r.buckets, np.int32) for r in numbered.collect()], labels)
    docs = spark.createDataFrame([(i, text(label)) for i, label in enumerate(labels.tolist())], "doc_id long, text string")
    found = {r.doc_id: r.quality >= 0.5 for r in score_quality(docs, model).collect()}
    assert np.mean([found[i] == bool(label) for i, label in enumerate(labels.tolist())]) >= 0.95
    assert score_quality(odd_docs, model).where("quality between 0 and 1").count() == 6 and score_quality(no_docs, model).count() == 0
    assert {r.quality for r in score_quality(odd_docs, fit_quality([], np.zeros(0))).collect()} == {0.5}


def test_pieces_are_those_of_the_library_and_give_the_text_back(spark, odd_docs, no_docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    vocabulary = default_vocabulary()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    rng = random.Random(4)
    texts = ["", " ", "a  b", "\n\nfoo\tbar \r\n  {", "日本語 🙂🙂 é é", "x" * 300 + "thethe" * 40, "        deep", *(prose(rng, kind, 300) for kind in SYLLABLES)]
    coder = PieceCoder(**vocabulary)
    ids, ends = coder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [library.encode(text) for text in texts]
    both = decode_pieces(encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary), vocabulary)
    assert [r for r in both.collect() if r.text != r.decoded] == []
    assert encode_texts(odd_docs, vocabulary).where("pieces IS NOT NULL").count() == 6 and encode_texts(no_docs, vocabulary).count() == 0
