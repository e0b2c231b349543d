"""People who probably exist twice despite typing errors.

Comparing everyone with everyone is out of the question, and so is comparing all
who share a popular value.  Instead, each text yields one key per character: the
text without that character.  Two texts that are one edit apart share a key, so
the join on the keys meets hardly any pair that isn't wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trasloco.functions.text import email_is_valid, normalise_lower, strip_ws, tax_code_is_valid
from trasloco.sources.handoff import write_csv


def edit_keys(text: Column, inserted: bool = True) -> Column:
    """Hashes of the text without one of its characters, for each character, and of its place.

    With ``inserted`` the place is left out and the text itself is a key too, so
    that texts of different length meet."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)), F.lit(0) if inserted else i))
    return F.array_distinct(F.array_append(without, F.xxhash64(text, F.lit(0)))) if inserted else without


def _close_values(values: DataFrame, keys: Column) -> DataFrame:
    """Pairs (group, a, b), a < b, of distinct values of a group that are at most one edit apart."""
    keyed = values.select("group", "value", F.explode(keys).alias("edit"))
    # most keys are held by one value and meet nothing: they go before the join
    shared = keyed.groupBy("group", "edit").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group", "edit")
    keyed = keyed.join(shared, ["group", "edit"], "left_semi")
    pairs = keyed.withColumnRenamed("value", "a").join(keyed.withColumnRenamed("value", "b"), ["group", "edit"]).where("a < b")
    return pairs.where(F.levenshtein("a", "b", 1) >= 0).select("group", "a", "b").distinct()


def _record_pairs(records: DataFrame, close: DataFrame) -> DataFrame:
    """Pairs (first, second) of the records (key, group, value) whose values are close or equal."""
    left, right = (records.select("group", F.col("value").alias(name), F.col("key").alias(f"key_{name}")) for name in "ab")
    apart = close.join(left, ["group", "a"]).join(right, ["group", "b"])
    equal = left.join(right.withColumnRenamed("b", "a"), ["group", "a"]).where("key_a < key_b")
    pairs = apart.select("key_a", "key_b").unionByName(equal.select("key_a", "key_b"))
    return pairs.select(F.least("key_a", "key_b").alias("first"), F.greatest("key_a", "key_b").alias("second"))


def build_possible_duplicates(records: DataFrame) -> DataFrame:
    """One row per pair of records that agree by a rule; ``first`` is the smaller key.

    ``records`` has a unique ``key``, ``firstname``, ``lastname``, ``tax_code``
    and ``email``.  Rule 'tax_code': both codes are valid and differ in at most
    one character.  Rule 'email': both e-mails are valid and equal, and the full
    names are at most one edit apart.  'both' if both rules hold."""
    code = F.upper(strip_ws("tax_code"))
    coded = records.select("key", F.lit("").alias("group"), code.alias("value")).where(tax_code_is_valid("value"))
    name = normalise_lower(F.regexp_replace(F.concat_ws(" ", "firstname", "lastname"), r"(?U)[\s\x1c-\x1f]+", " "))
    mailed = records.select("key", normalise_lower("email").alias("group"), name.alias("value")).where(email_is_valid("group"))
    by_code = _close_values(coded.select("group", "value").distinct(), edit_keys(F.col("value"), inserted=False))
    by_name = _close_values(mailed.select("group", "value").distinct(), edit_keys(F.col("value")))
    found = _record_pairs(coded, by_code).withColumn("rule", F.lit("tax_code")).unionByName(
        _record_pairs(mailed, by_name).withColumn("rule", F.lit("email")))
    return found.groupBy("first", "second").agg(F.min("rule").alias("least"), F.max("rule").alias("most")).select(
        "first", "second", F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(F.lit("both")).alias("rule"))


def people_records(persona: DataFrame, prefix: str) -> DataFrame:
    """The records of the people table, keyed by the prefix and the person's id."""
    return persona.select(F.concat(F.lit(prefix), F.col("PRSN_id").cast("string")).alias("key"), F.col("PRSN_nome").alias("firstname"),
                          F.col("PRSN_cognome").alias("lastname"), F.col("PRSN_codFiscale").alias("tax_code"), F.col("PRSN_mail").alias("email"))


def write_for_review(pairs: DataFrame, records: DataFrame, out_dir: str) -> None:
    """Write each pair with both records side by side as CSV, for someone to decide."""
    sides = [records.select(F.col("key").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in records.columns if c != "key")) for name in ("first", "second")]
    rows = pairs.join(sides[0], "first").join(sides[1], "second")
    write_csv(rows.sortWithinPartitions("first", "second"), out_dir)
