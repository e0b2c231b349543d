"""Draws the questions of random quizzes from their libraries, in a way that can be repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANK = 1


def library_questions(answers: DataFrame) -> DataFrame:
    """The distinct questions (LKQL_LIBRERIA_Id, DMND_Id) of each question bank."""
    return answers.where(F.col("QSTN_Tipo") == BANK).select(F.col("RSQS_QSTN_Id").alias("LKQL_LIBRERIA_Id"), "DMND_Id").distinct()


def draw_questions(settings: DataFrame, questions: DataFrame, seed: int = 0) -> DataFrame:
    """``maxquestions`` questions for each quiz and library of ``settings``, or all if the library has fewer.

    Each quiz takes the questions with the smallest hashes of seed, quiz, library
    and question.  So the draw depends on nothing else, and every task can drop
    the questions that are out of the running before they are shuffled."""
    most = settings.agg(F.max("maxquestions")).first()[0] or 0
    keys = ["LKQL_QSTN_Id", "LKQL_LIBRERIA_Id"]
    lot = F.xxhash64(F.lit(seed).cast("long"), *keys, "DMND_Id")
    rows = settings.select(*keys, F.col("maxquestions").cast("long").alias("maxquestions")).join(questions, "LKQL_LIBRERIA_Id").withColumn("lot", lot)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("lot", "DMND_Id"))
    return rows.withColumn("place", place).where(F.col("place") <= most).where("place <= maxquestions").select(*keys, "DMND_Id", "maxquestions")


def short_libraries(settings: DataFrame, questions: DataFrame) -> DataFrame:
    """The quizzes that ask a library for more questions than it holds."""
    held = questions.groupBy("LKQL_LIBRERIA_Id").agg(F.count(F.lit(1)).alias("questions"))
    return settings.join(held, "LKQL_LIBRERIA_Id", "left").fillna(0, ["questions"]).where("questions < maxquestions")
