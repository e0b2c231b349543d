"""Reports that help to decide what is worth migrating."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.functions.text import is_blank, strip_ws
from trasloco.plans.questionnaires import CHOICE, NUMBER, QUIZ, RANDOM_QUIZ, RATING, SURVEY
from trasloco.plans.users import account_candidates, account_keys
from trasloco.sources.tables import Source

# Tables that hold people's history, and the column that names the person.
HISTORY = {"ruolo_persona_comunita": "RLPC_PRSN_id", "ep_stat": "IdPerson", "qs_risposta": "RSQS_PRSN_Id",
           "scorm_track": "LEARNER_ID"}


def build_history_coverage(s: Source) -> DataFrame:
    """Rows and people of each history table by what becomes of the person.

    Rows are counted per person first, so a person with very many rows is one
    row when the people are joined."""
    accounts = account_keys(s.persona).select("PRSN_id", F.lit("account").alias("_account"))
    usable = account_candidates(s.persona).select("PRSN_id", F.lit("linked").alias("_linked"))
    fates = s.persona.select("PRSN_id").join(accounts, "PRSN_id", "left").join(usable, "PRSN_id", "left").select(
        F.col("PRSN_id").cast("string").alias("person"), F.coalesce("_account", "_linked", F.lit("rejected")).alias("fate"))
    records = reduce(DataFrame.unionByName, (
        s.table(name).groupBy(strip_ws(F.col(column).cast("string")).alias("person")).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit(name)) for name, column in HISTORY.items()))
    return records.join(fates, "person", "left").groupBy("source", F.coalesce("fate", F.lit("unknown")).alias("fate")).agg(
        F.sum("rows").alias("records"), F.count("person").alias("people"))


def history_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much history reaches an account, directly or through a merged duplicate, and how much is lost."""
    return build_history_coverage(Source(spark, source_dir))


def build_survey_results(answers: DataFrame) -> DataFrame:
    """Per survey question and option: answers, share of respondents and mean value.

    Everything is first brought to one row per attempt and option, which also
    removes repeated rows."""
    rows = answers.where((F.col("QSTN_Tipo") == SURVEY) & F.col("RSQS_DataFine").isNotNull())
    text, kind = strip_ws("TestoOpzione"), F.col("DMND_Tipo")
    value = F.when(kind == RATING, F.col("Valore").cast("double")).when(kind == NUMBER, F.col("Numero"))
    option = ["RSQS_QSTN_Id", "DMND_Id", "DMND_Tipo", "NumeroOpzione"]
    attempts = rows.groupBy(*option, "RSQS_Id").agg(
        F.min(F.when(~is_blank(text), text)).alias("text"), F.collect_set(value).alias("values"))
    total = F.aggregate("values", F.lit(0.0), lambda a, b: a + b)
    options = attempts.groupBy(*option).agg(
        F.min("text").alias("option_text"), F.count(F.lit(1)).alias("answers"),
        F.sum(total).alias("total"), F.sum(F.size("values")).alias("n"))
    question = ["RSQS_QSTN_Id", "DMND_Id"]
    asked = attempts.select(*question, "RSQS_Id").distinct().groupBy(*question).agg(F.count(F.lit(1)).alias("respondents"))
    return options.join(asked, question).select(
        *option, "option_text", "answers", "respondents", (F.col("answers") / F.col("respondents")).alias("share"),
        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean_value"))


def survey_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each survey option was chosen, by what share of respondents, and mean ratings and numbers."""
    return build_survey_results(Source(spark, source_dir).qs_risposta)


def build_item_analysis(answers: DataFrame) -> DataFrame:
    """Difficulty of each quiz question, and how well it tells good attempts from poor ones.

    Discrimination is the correlation between a right answer and the number
    of other questions right in the attempt, from whole-number sums."""
    rows = answers.where(F.col("QSTN_Tipo").isin(QUIZ, RANDOM_QUIZ) & (F.col("DMND_Tipo") == CHOICE)
                         & F.col("RSQS_DataFine").isNotNull())
    attempt = ["RSQS_QSTN_Id", "RSQS_Id"]
    marked = rows.groupBy(*attempt, "DMND_Id").agg(F.min(F.coalesce("isCorretta", F.lit(False))).cast("long").alias("x"))
    marks = marked.join(marked.groupBy(*attempt).agg(F.sum("x").alias("total")), attempt).withColumn("y", F.col("total") - F.col("x"))
    whole = lambda c: F.sum(c).cast("decimal(19,0)")
    sums = marks.groupBy("RSQS_QSTN_Id", "DMND_Id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("x").alias("right_answers"), whole(F.col("y")).alias("y"),
        whole(F.col("x") * F.col("y")).alias("xy"), whole(F.col("y") * F.col("y")).alias("yy"))
    n, x = F.col("attempts").cast("decimal(19,0)"), F.col("right_answers").cast("decimal(19,0)")
    spread_x, spread_y = n * x - x * x, n * F.col("yy") - F.col("y") * F.col("y")
    both = (n * F.col("xy") - x * F.col("y")).cast("double")
    known = (spread_x > 0) & (spread_y > 0)
    return sums.select(
        "RSQS_QSTN_Id", "DMND_Id", "attempts", "right_answers", (F.col("right_answers") / F.col("attempts")).alias("difficulty"),
        F.when(known, F.round(both / F.sqrt(spread_x.cast("double")) / F.sqrt(spread_y.cast("double")), 6)).alias("discrimination"))


def quiz_item_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Difficulty and discrimination of every quiz question."""
    return build_item_analysis(Source(spark, source_dir).qs_risposta)
