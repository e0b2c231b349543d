"""Checks texts against a table of thresholds, as one projection of built-in functions.

``text_counts`` counts words, characters, symbols, stop words and lines once
per text.  Each row of ``RULES`` gives a ratio of these counts and the range in
which it must lie; ``broken_rules`` compiles the whole table into one column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.texts import table

SYMBOLS = "#*$%&|<>"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
MIN_WORDS = 50

#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "a al and are as at au aus avec be been but by con dans das de del dem den der des die du ein eine el en es est et for from für had has "
    "have he his ich il im in is ist it la las le les lo los mit ne nicht not of on or par para pas por pour que qui se sich sie su sur that "
    "the this to un una und une von was with y you zu"
).split()


class Rule(NamedTuple):
    """``part`` divided by ``whole``, two of the counts, must lie from ``least`` to ``most``; nothing is wrong if ``whole`` is 0."""

    name: str
    part: str
    whole: str
    least: float
    most: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 15),
    Rule("symbols", "n_symbols", "n_words", 0, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.01, 0.9),
    Rule("exclamations", "n_exclamations", "n_words", 0, 0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0, 0.5),
    Rule("words_with_letters", "n_letter_words", "n_words", 0.6, 1),
)


def _repeated_runs(words: Column) -> Column:
    """The places of runs of three words, sorted by a short hash of the run in the upper bits; null if no run occurs twice."""
    starts = F.sequence(F.lit(1), F.size(words) - 2)

    def run_hash(i: Column) -> Column:
        return F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1))

    repeats = F.size(F.array_distinct(F.transform(starts, run_hash))) < F.size(words) - 2
    return F.when((F.size(words) > 3) & repeats, F.sort_array(F.transform(starts, lambda i: F.shiftleft(run_hash(i), 31).bitwiseOR(i.cast("long")))))


def _beside_equal(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items of a sorted array whose key equals that of the item before or after."""
    def same(x: Column, k: Column) -> Column:
        return F.coalesce(key(x) == key(F.get(items, k - 1)), F.lit(False)) | F.coalesce(key(x) == key(F.get(items, k + 1)), F.lit(False))

    return F.filter(items, same)


def _run_texts(hashed: Column, words: Column) -> Column:
    """The runs whose hash occurs twice, as sorted (run, place): a shared hash may still be chance."""
    places = F.transform(_beside_equal(hashed, lambda x: F.shiftright(x, 31)), lambda x: x.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    return F.sort_array(F.transform(places, lambda i: F.struct(F.concat_ws(" ", F.slice(words, i, 3)).alias("run"), i.alias("place"))))


def _covered_words(runs: Column) -> Column:
    """How many words lie in the runs that occur twice or more."""
    places = F.sort_array(F.transform(_beside_equal(runs, lambda x: x["run"]), lambda x: x["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-2).alias("last"))
    total = F.aggregate(places, start, lambda sofar, place: F.struct((sofar["words"] + F.least(F.lit(3), place - sofar["last"])).alias("words"), place.alias("last")))
    return F.coalesce(total["words"], F.lit(0))


def text_counts(docs: DataFrame, text: str = "text", counts: str = "counts") -> DataFrame:
    """Adds ``counts``, a struct of all that the rules measure, replacing a column of that name.

    A null text counts as empty.  Other columns stay, whatever their names."""
    others = [c for c in docs.columns if c != counts]
    row = F.struct(*others).alias("row") if others else F.lit(None).alias("row")
    split = docs.select(row, F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = split.select(
        "row", "text",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
    ).withColumn("runs", _repeated_runs(F.col("words"))).withColumn("runs", _run_texts(F.col("runs"), F.col("words")))
    numbers = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _covered_words(F.col("runs")),
        "n_lines": F.size("lines"),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))),
        "n_exclamations": F.length(F.regexp_replace("text", "[^!]+", "")),
        "n_letter_words": F.size(F.filter("words", lambda w: w.rlike(r"\p{L}"))),
    }
    counted = split.select("row", F.struct(*(n.cast("long").alias(name) for name, n in numbers.items())).alias("counts"))
    return counted.select(*(F.col("row")[c].alias(c) for c in others), F.col("counts").alias(counts))


def broken_rules(rules: Sequence[Rule] = RULES, counts: str = "counts") -> Column:
    """The names of the rules that a text breaks, in the order of the table."""
    row = F.col(counts)
    outside = [F.when(~F.try_divide(row[rule.part], row[rule.whole]).between(rule.least, rule.most), F.lit(rule.name)) for rule in rules]
    return F.array_compact(F.array(*outside)) if outside else F.array().cast("array<string>")


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the rules count in each document and whether it is kept.

    A document fails at once with under 50 words or if repeated runs of three
    words hold more than half of its words; else the threshold table decides."""
    docs = text_counts(table(spark, source_dir, "documents").select("doc_id", "text"))
    few = F.col("n_words") < MIN_WORDS
    judged = docs.select("doc_id", "counts.*", broken_rules().alias("broken_rules"))
    judged = judged.withColumn("base_failed", few | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")
