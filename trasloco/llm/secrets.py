"""Finds secrets in texts: known formats by pattern, others by how random they look.

Two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are trained on labelled samples.  A long token is
reported when random text explains it so much better than an identifier does
that even a rare secret is the likelier reading.  Scanning is one pass of
column expressions over the texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.texts import bounded_sample, table

ASSIGNMENT = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
IDENTIFIER = r"[A-Za-z_]{8,}"
#: Identifiers that look random but open nothing.
UNIQUE_ID = r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
SEPARATORS = [ord(c) for c in "/_-+"]
KINDS = ("assign", "access", "hex", "random")
CODES = 128
SPAN = "array<struct<start:int,rank:int,end:int>>"


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratio, random against identifier, of each pair of adjacent ASCII characters."""

    ratios: tuple[float, ...]

    def column(self) -> Column:
        return F.split(F.lit(",".join(f"{x:.4f}" for x in self.ratios)), ",").cast("array<double>")


def labelled_samples(docs: DataFrame, text: str = "text", bound: int = 2_000, key: str = "doc_id") -> DataFrame:
    """Ordinary names and random strings (sample, random), from about ``bound`` documents.

    The ordinary ones are the long plain words of the texts, alone and as parts
    of names: joined in camel case, in capitals, with a number behind, and long
    numbers.  The random strings are digests of those words in hexadecimal, in
    base 64 and in upper case."""
    chosen = bounded_sample(docs.select(F.col(key).alias("key"), F.col(text).alias("body")), F.col("key"), bound)
    words = chosen.select(F.explode(F.array_distinct(F.regexp_extract_all("body", F.lit(IDENTIFIER), F.lit(0)))).alias("word"))
    digest, number = F.sha2("word", 256), F.abs(F.xxhash64("word")).cast("string")
    encoded = F.base64(F.unhex(digest))
    ordinary = [F.col("word"), F.concat(F.lower("word"), F.initcap("word")), F.upper("word"), F.concat(F.initcap("word"), F.substring(number, 1, 3)), number]
    samples = [F.struct(name.alias("sample"), F.lit(False).alias("random")) for name in ordinary]
    samples += [F.struct(secret.alias("sample"), F.lit(True).alias("random")) for secret in (digest, encoded, F.upper(encoded))]
    return words.select(F.inline(F.array(*samples)))


def fit_character_models(samples: DataFrame) -> CharacterModels:
    """Counts the character pairs of the labelled samples (sample, random).

    Only the counts reach the driver, one for each pair of ASCII characters
    and label at most.  Without samples every ratio is 0 and nothing is found."""
    codes = F.transform(F.split("sample", ""), lambda c: F.ascii(c))
    pairs = samples.select("random", codes.alias("codes")).select(
        "random",
        F.explode(F.zip_with(F.slice("codes", 1, F.greatest(F.size("codes") - 1, F.lit(0))), F.slice("codes", 2, F.size("codes")), lambda a, b: a * CODES + b)).alias("pair"),
    )
    counts = np.zeros((2, CODES, CODES))
    for row in pairs.where(f"pair >= 0 AND pair < {CODES * CODES}").groupBy("random", "pair").count().collect():
        counts[int(row["random"]), row["pair"] // CODES, row["pair"] % CODES] += row["count"]
    # Pairs that are rare or new fall back on how common their second character is.
    single = counts.sum(axis=1, keepdims=True) + 0.5
    chance = np.log((counts + 4 * single / single.sum(axis=2, keepdims=True)) / (counts.sum(axis=2, keepdims=True) + 4))
    return CharacterModels(tuple((chance[1] - chance[0]).ravel().tolist()))


def _spans(text: Column, pattern: str, kind: str, keep: Column | None = None) -> Column:
    """Start and end of each match, in code points.

    The texts between the matches and the matches themselves take turns, so
    their lengths add up to the positions.  ``keep`` has a flag per match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    keep = F.transform(matches, lambda _: F.lit(True)) if keep is None else keep
    steps = F.zip_with(F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))), keep, lambda s, k: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), k.alias("keep")))
    rank = F.lit(KINDS.index(kind))
    found = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda so, s: F.struct(
            (so["at"] + s["gap"] + F.coalesce(s["size"], F.lit(0))).alias("at"),
            F.when(s["keep"], F.concat(so["spans"], F.array(F.struct((so["at"] + s["gap"]).alias("start"), rank.alias("rank"), (so["at"] + s["gap"] + s["size"]).alias("end"))))).otherwise(so["spans"]).alias("spans"),
        ),
        lambda so: so["spans"],
    )
    return F.when(F.exists(keep, lambda k: k), found).otherwise(F.array().cast(SPAN))


def _log_odds(token: Column, ratios: Column) -> Column:
    """Sum of the ratios over the token's adjacent characters; separators tell nothing, since paths and keys both have them."""
    return F.aggregate(
        F.transform(F.split(token, ""), lambda c: F.ascii(c)),
        F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda so, c: F.struct(c.alias("last"), (so["sum"] + F.when((so["last"] >= 0) & ~so["last"].isin(SEPARATORS) & ~c.isin(SEPARATORS), F.element_at(ratios, so["last"] * CODES + c + 1)).otherwise(0.0)).alias("sum")),
        lambda so: so["sum"],
    )


def find_secrets(docs: DataFrame, models: CharacterModels, text: str = "text", rarity: float = 1e4) -> DataFrame:
    """Adds ``secrets``, an array of (start, rank, end) in order of start, to each row.

    ``rank`` is the place of the kind in ``KINDS``; ends are exclusive and
    positions count code points.  Formats that are known are always reported.
    Other long tokens are reported as ``random`` if their likelihood ratio is
    over ``rarity``, the number of ordinary tokens for each secret, unless they
    cover just the place of a known key.  A null or empty text has no
    secrets; a column named ``secrets`` is replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    assigned = F.transform(F.regexp_extract_all(body, F.lit(ASSIGNMENT), F.lit(1)), lambda value: F.length(value) >= ASSIGNED_LENGTH)
    suspicious = F.transform(F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)), lambda token: (_log_odds(token, models.column()) > float(np.log(rarity))) & ~token.rlike(UNIQUE_ID))
    keys = F.concat(_spans(body, ACCESS_KEY, "access"), _spans(body, HEX_KEY, "hex"))
    random = F.filter(_spans(body, CANDIDATE, "random", suspicious), lambda r: ~F.array_contains(F.transform(keys, lambda k: F.struct(k["start"], k["end"])), F.struct(r["start"], r["end"])))
    return docs.withColumn("secrets", F.array_sort(F.concat(_spans(body, ASSIGNMENT, "assign", assigned), keys, random)))


def mask_secrets(docs: DataFrame, models: CharacterModels, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replaces each secret by ``mask``; spans that overlap become one mask.  Other texts, null included, stay as they are."""
    body = F.col(text)
    pieces = F.aggregate(
        F.col("secrets"),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda so, s: F.struct(
            F.greatest(so["at"], s["end"]).alias("at"),
            F.when((s["start"] >= so["at"]), F.concat(so["parts"], F.array(F.substring(body, so["at"] + 1, s["start"] - so["at"]), F.lit(mask)))).otherwise(so["parts"]).alias("parts"),
        ),
        lambda so: F.concat(F.array_join(so["parts"], ""), F.substring(body, so["at"] + 1, F.length(body))),
    )
    return find_secrets(docs, models, text).withColumn(text, F.when(F.size("secrets") > 0, pieces).otherwise(body)).drop("secrets")


def _listing(spans: Column) -> Column:
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, a digest of their places, and all places found."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_character_models(labelled_samples(docs))).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listing(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        _listing(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )
