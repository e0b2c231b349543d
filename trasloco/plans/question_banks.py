"""Requests that create the question banks, which random quizzes draw from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trasloco.functions.text import double_text
from trasloco.operators.outbox import outbox, parameter_rows
from trasloco.plans.catalogue import build_categories
from trasloco.plans.questionnaires import BANK, CHOICE, DROPDOWN, question_key
from trasloco.sources.tables import Source

ENDPOINT = "local_modcustomfields_create_question_bank"


def bank_questions(answers: DataFrame) -> DataFrame:
    """One row per question of a bank: its texts, options and whether only one may be chosen.

    The options are those that some attempt chose, since unanswered ones leave no row."""
    bank = answers.where(F.col("QSTN_Tipo") == BANK)
    key = ["RSQS_QSTN_Id", "DMND_Id"]
    whole = F.col("NumeroOpzione").isNotNull() & F.col("TestoOpzione").isNotNull() & F.col("Peso").isNotNull()
    several = bank.groupBy(*key, "RSQS_Id").agg((F.min("NumeroOpzione") < F.max("NumeroOpzione")).alias("several")).groupBy(*key).agg(F.bool_or("several").alias("several"))
    questions = bank.groupBy(*key).agg(
        F.min("LKQD_NumeroDomanda").alias("number"), F.coalesce(F.min("DMML_Testo"), F.lit("")).alias("text"), F.min("DMND_Tipo").alias("type"),
        F.sort_array(F.collect_set(F.when(whole, F.struct("NumeroOpzione", "TestoOpzione", "Peso")))).alias("options"))
    choice = F.array_join(F.transform("options", lambda o: F.concat(o["TestoOpzione"], F.lit("$$"), double_text(o["Peso"] / 100))), "@@")
    percent = F.array_join(F.transform("options", lambda o: F.concat(F.lit("%"), F.regexp_replace(double_text(o["Peso"]), r"\.0$", ""), F.lit("%"), o["TestoOpzione"])), "~")
    dropdown = F.when(percent.contains("%100%"), percent).otherwise(F.replace(percent, F.lit("%0%"), F.lit("")))
    return questions.join(several, key).select(
        *key, "number", "text", "type", question_key(F.col("text"), F.col("DMND_Id")).alias("name"),
        F.when(F.col("type") == CHOICE, choice).when(F.col("type") == DROPDOWN, dropdown).alias("answers"),
        F.when(F.col("type") == CHOICE, F.when(F.col("several"), "0").otherwise("1")).alias("single"))


def build_bank_requests(answers: DataFrame, categories: DataFrame) -> DataFrame:
    """One request per bank: its name and category, then its questions in order."""
    banks = answers.where(F.col("QSTN_Tipo") == BANK).groupBy("RSQS_QSTN_Id").agg(F.min("QSML_Nome").alias("name"), F.min("QSGR_CMNT_Id").alias("idnumber"))
    known = categories.select("idnumber", F.col("idnumber").alias("category")).distinct()
    head = parameter_rows(banks.join(known, "idnumber", "left"), ENDPOINT, ["RSQS_QSTN_Id"],
                          {"qbankname": F.col("name"), "categoryid": F.coalesce("category", F.lit(0))})
    place = F.row_number().over(Window.partitionBy("RSQS_QSTN_Id").orderBy("number", "DMND_Id")) - 1
    rows = bank_questions(answers).withColumn("place", place).withColumn("block", F.lit(0))
    fields = {"text": F.col("text"), "tipo": F.col("type"), "name": F.col("name"), "answers": F.col("answers"), "single": F.col("single")}
    # only choices and drop-downs have answers; all other values are filled
    return head.unionByName(outbox(rows, ENDPOINT, "questions", "block", "place", fields, ["RSQS_QSTN_Id"]).drop("block_id").where("value IS NOT NULL"))


def question_bank_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that create each question bank with all its questions."""
    s = Source(spark, source_dir)
    return build_bank_requests(s.qs_risposta, build_categories(s.comunita, s.ep_path))
