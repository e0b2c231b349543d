"""Questionnaires: quizzes, surveys, their questions and the answers given.

``qs_risposta`` holds one row per answer item of an attempt, with the
attempt, questionnaire and question repeated on every row.  Attempts,
questions and options are derived from it with aggregations; answers of one
attempt and question (a handful of options) are gathered with
``collect_list`` and assembled with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trasloco.functions.text import double_text, remove_all_ws, strip_ws
from trasloco.functions.timefmt import epoch_or_zero
from trasloco.operators.dedup import keep_max, keep_min
from trasloco.operators.outbox import outbox, parameter_rows
from trasloco.plans.users import account_of_person
from trasloco.sources.tables import Source

SURVEY, BANK, QUIZ, RANDOM_QUIZ = 0, 1, 5, 7
RATING, NUMBER, CHOICE, DROPDOWN, TEXT = 1, 2, 3, 4, 5
JOIN = ";;;"
RATING_SEP = "@@@"


def build_last_attempts(qs: DataFrame) -> DataFrame:
    """Newest finished attempt (end address recorded) per person and questionnaire."""
    finished = qs.where(F.col("RSQS_IndirizzoIPEnd").isNotNull())
    last = keep_max(finished, ["RSQS_PRSN_Id", "RSQS_QSTN_Id"], [F.col("RSQS_DataInizio"), F.col("RSQS_Id")],
                    ["RSQS_Id", "RSQS_DataInizio", "RSQS_DataFine"])
    return last.select("RSQS_PRSN_Id", "RSQS_QSTN_Id", "RSQS_Id", "RSQS_DataInizio", "RSQS_DataFine")


def last_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest finished attempt per person and questionnaire, the one whose answers are migrated."""
    return build_last_attempts(Source(spark, source_dir).qs_risposta)


def repeated_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with more than two attempts at one questionnaire."""
    qs = Source(spark, source_dir).qs_risposta
    attempts = qs.select("RSQS_QSTN_Id", "RSQS_PRSN_Id", "RSQS_Id").distinct()
    n = attempts.groupBy("RSQS_QSTN_Id", "RSQS_PRSN_Id").agg(F.count(F.lit(1)).alias("attempts"))
    return n.where(F.col("attempts") > 2)


def random_quiz_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions drawn in each person's last random-quiz attempt, one per position."""
    qs = Source(spark, source_dir).qs_risposta
    last = build_last_attempts(qs).select("RSQS_Id")
    rows = qs.where(F.col("RSQS_QSRD_Id").isNotNull()).join(last, "RSQS_Id", "left_semi")
    one = keep_min(rows, ["RSQS_QSTN_Id", "RSQS_PRSN_Id", "LKQD_NumeroDomanda"], [F.col("DMND_Id")],
                   ["DMND_Id", "DMND_Tipo", "RSQS_Id", "RSQS_DataInizio", "RSQS_DataFine"])
    return one.select("RSQS_QSTN_Id", "RSQS_PRSN_Id", "LKQD_NumeroDomanda", "DMND_Id", "DMND_Tipo", "RSQS_Id",
                      epoch_or_zero("RSQS_DataInizio").alias("time_start"),
                      epoch_or_zero("RSQS_DataFine").alias("time_end"))


def survey_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answered questions of finished non-random attempts; both epochs come from the end date,
    as the source export records them."""
    qs = Source(spark, source_dir).qs_risposta
    rows = qs.where(F.col("RSQS_QSRD_Id").isNull() & F.col("RSQS_DataFine").isNotNull())
    g = rows.groupBy("RSQS_Id", "DMND_Id").agg(
        F.min("RSQS_QSTN_Id").alias("RSQS_QSTN_Id"), F.min("RSQS_PRSN_Id").alias("RSQS_PRSN_Id"),
        F.min("DMND_Tipo").alias("DMND_Tipo"), F.min("LKQD_NumeroDomanda").alias("LKQD_NumeroDomanda"),
        F.min("RSQS_DataFine").alias("_end"))
    return g.select("RSQS_Id", "DMND_Id", "RSQS_QSTN_Id", "RSQS_PRSN_Id", "DMND_Tipo", "LKQD_NumeroDomanda",
                    epoch_or_zero("_end").alias("time_start"), epoch_or_zero("_end").alias("time_end"))


def answer_text(tipo: Column) -> Column:
    """Text of one answer item by question kind; null parts give null."""
    return (
        F.when(tipo == CHOICE, F.coalesce(F.col("TestoLibero"), F.col("TestoOpzione")))
        .when(tipo == DROPDOWN, F.col("TestoOpzione"))
        .when(tipo == RATING, F.concat(F.col("TestoOpzione"), F.lit(RATING_SEP), F.col("Valore").cast("string")))
        .when(tipo == TEXT, F.col("TestoLibero"))
        .when(tipo == NUMBER, double_text(F.col("Numero")))
    )


def build_answer_export(qs: DataFrame) -> DataFrame:
    """Distinct answers: a question answered twice with different texts keeps both."""
    return qs.select("RSQS_Id", "DMND_Id", "NumeroOpzione", "DMND_Tipo", answer_text(F.col("DMND_Tipo")).alias("answer")).distinct()


def answer_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every answer item as text by question kind."""
    return build_answer_export(Source(spark, source_dir).qs_risposta)


ANSWER_KINDS = {CHOICE: "choice", DROPDOWN: "dropdown", RATING: "rating", TEXT: "text", NUMBER: "number"}


def write_answer_tables(answers: DataFrame, out_dir: str) -> None:
    """One hand-off table per answer kind (Parquet), under ``out_dir/<kind>``."""
    for tipo, kind in ANSWER_KINDS.items():
        answers.where(F.col("DMND_Tipo") == tipo).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{kind}")


def quiz_attempt_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished quiz attempts with the chosen answer index (from zero) per question."""
    qs = Source(spark, source_dir).qs_risposta
    rows = qs.where(F.col("QSTN_Tipo").isin(QUIZ, RANDOM_QUIZ) & F.col("RSQS_DataFine").isNotNull()
                    & F.col("NumeroOpzione").isNotNull())
    rows = rows.select("RSQS_Id", "DMND_Id", "NumeroOpzione", "RSQS_PRSN_Id", "RSQS_QSTN_Id", "LKQD_NumeroDomanda",
                       (F.col("NumeroOpzione") - 1).alias("choice"),
                       F.when(F.col("DMND_Tipo") == CHOICE, F.col("isCorretta")).alias("correct"))
    return keep_min(rows, ["RSQS_Id", "DMND_Id", "NumeroOpzione"],
                    [F.col("RSQS_PRSN_Id"), F.col("RSQS_QSTN_Id"), F.col("LKQD_NumeroDomanda"), F.col("correct")])


def attempts_of_accounts(qs: DataFrame, persona: DataFrame) -> DataFrame:
    """(RSQS_Id, login, time_start, time_end) of the finished attempts of people who have an account, their own or a merged one."""
    attempts = qs.where(F.col("RSQS_DataFine").isNotNull()).groupBy("RSQS_Id").agg(
        F.min("RSQS_PRSN_Id").alias("PRSN_id"), epoch_or_zero(F.min("RSQS_DataInizio")).alias("time_start"), epoch_or_zero(F.max("RSQS_DataFine")).alias("time_end"))
    accounts = account_of_person(persona).select("PRSN_id", remove_all_ws("account_username").alias("login"))
    return attempts.join(accounts, "PRSN_id").drop("PRSN_id")


def question_keys(qs: DataFrame) -> DataFrame:
    """(DMND_Id, question_key) of each question."""
    return qs.groupBy("DMND_Id").agg(F.min("DMML_Testo").alias("text")).select("DMND_Id", question_key(F.col("text"), F.col("DMND_Id")).alias("question_key"))


def quiz_attempt_requests(plan: DataFrame, attempts: DataFrame, keys: DataFrame) -> DataFrame:
    """Outbox per attempt of an account: start it with the questions that were asked, answer them, finish it.

    ``attempts`` and ``keys`` come from ``attempts_of_accounts`` and ``question_keys``."""
    plan = plan.join(attempts, "RSQS_Id")
    per_attempt = plan.select("RSQS_Id", "RSQS_QSTN_Id", "login", "time_start", "time_end").distinct()
    start = parameter_rows(per_attempt, "mod_quiz_start_attempt", ["RSQS_Id"],
                           {"quizid": F.col("RSQS_QSTN_Id"), "userid": F.col("login"), "time_start": F.col("time_start")})
    attempt = Window.partitionBy("RSQS_Id")
    asked = plan.select("RSQS_Id", "DMND_Id", "LKQD_NumeroDomanda").distinct().join(keys, "DMND_Id").withColumn(
        "_i", F.row_number().over(attempt.orderBy("LKQD_NumeroDomanda", "DMND_Id")) - 1).withColumn("_block", F.lit(0))
    forced = outbox(asked, "mod_quiz_start_attempt", "forcequestions", "_block", "_i", {"slot": F.col("LKQD_NumeroDomanda"), "value": F.col("question_key")}, ["RSQS_Id"])
    place = F.row_number().over(attempt.orderBy("LKQD_NumeroDomanda", "DMND_Id", "choice")) - 1
    chosen = plan.join(keys, "DMND_Id").withColumn("_i", place).withColumn("_block", F.lit(0))
    answers = outbox(chosen, "mod_quiz_process_attempt", "data", "_block", "_i",
                     {"slot": F.col("LKQD_NumeroDomanda"), "question": F.col("question_key"), "choice": F.col("choice")}, ["RSQS_Id"])
    finish = parameter_rows(per_attempt, "mod_quiz_process_attempt", ["RSQS_Id"], {"finishattempt": F.lit(1), "time_end": F.col("time_end")})
    return start.unionByName(forced.drop("block_id")).unionByName(answers.drop("block_id")).unionByName(finish)


def build_survey_responses(qs: DataFrame) -> DataFrame:
    """One row per finished survey attempt and question, with its parts in order of option number, then text.

    Parts that lack something are left out, and repeated ones count once."""
    option = strip_ws("TestoOpzione")
    part = (F.when(F.col("DMND_Tipo").isin(CHOICE, DROPDOWN), option)
            .when(F.col("DMND_Tipo") == RATING, F.concat(option, F.lit(RATING_SEP), F.col("Valore").cast("string")))
            .when(F.col("DMND_Tipo") == TEXT, F.col("TestoLibero"))
            .when(F.col("DMND_Tipo") == NUMBER, double_text(F.col("Numero"))))
    item = F.struct(F.col("NumeroOpzione").isNull().alias("last"), "NumeroOpzione", F.col("part"))
    g = qs.where((F.col("QSTN_Tipo") == SURVEY) & F.col("RSQS_DataFine").isNotNull()).withColumn("part", part).groupBy("RSQS_Id", "DMND_Id").agg(
        F.min("RSQS_PRSN_Id").alias("RSQS_PRSN_Id"), F.min("RSQS_QSTN_Id").alias("RSQS_QSTN_Id"), F.min("DMND_Tipo").alias("DMND_Tipo"),
        F.sort_array(F.collect_set(F.when(F.col("part").isNotNull(), item))).alias("items"))
    parts = F.transform("items", lambda x: x["part"])
    once = F.when(F.col("DMND_Tipo").isin(CHOICE, DROPDOWN), F.array_distinct(parts)).otherwise(parts)
    return g.select("RSQS_Id", "DMND_Id", "RSQS_PRSN_Id", "RSQS_QSTN_Id", "DMND_Tipo", F.array_join(once, JOIN).alias("value"))


def survey_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey responses per finished survey attempt and question, multi-part answers joined with ';;;'."""
    return build_survey_responses(Source(spark, source_dir).qs_risposta)


def survey_response_requests(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Outbox with one response request per attempt of an account: who answered when, and each question with its value."""
    keys = ["RSQS_Id", "RSQS_QSTN_Id", "RSQS_PRSN_Id"]
    known = responses.join(attempts, "RSQS_Id")
    w = Window.partitionBy("RSQS_Id").orderBy("DMND_Id")
    numbered = known.withColumn("_i", F.row_number().over(w) - 1).withColumn("_blk", F.lit(0))
    endpoint = "mod_questionnaire_submit_questionnaire_response"
    head = parameter_rows(known.select(*keys, "login", "time_end").distinct(), endpoint, keys,
                          {"questionnaireid": F.col("RSQS_QSTN_Id"), "userid": F.col("login"), "time": F.col("time_end")})
    fields = {"questionid": F.col("DMND_Id"), "value": F.col("value")}
    return head.unionByName(outbox(numbered, endpoint, "responses", "_blk", "_i", fields, keys=keys).drop("block_id"))


# ---------------------------------------------------------------------------
# Questionnaire and question catalogues derived from the answer rows.

def questionnaires(qs: DataFrame) -> DataFrame:
    """One row per questionnaire: type, community, name, open and close epochs
    (first start and last end seen, 0 when none) and, for random quizzes, the
    largest number of questions drawn in one attempt."""
    per_attempt = qs.groupBy("RSQS_QSTN_Id", "RSQS_Id").agg(F.countDistinct("DMND_Id").alias("_q"))
    drawn = per_attempt.groupBy("RSQS_QSTN_Id").agg(F.max("_q").alias("_maxq"))
    q = qs.groupBy("RSQS_QSTN_Id").agg(
        F.min("QSTN_Tipo").alias("QSTN_Tipo"), F.min("QSGR_CMNT_Id").alias("QSGR_CMNT_Id"),
        F.min("QSML_Nome").alias("QSML_Nome"), F.min("RSQS_DataInizio").alias("_open"),
        F.max("RSQS_DataFine").alias("_close"))
    q = q.join(drawn, "RSQS_QSTN_Id", "left")
    return q.select(
        F.col("RSQS_QSTN_Id").alias("QSTN_Id"), "QSTN_Tipo", "QSGR_CMNT_Id", "QSML_Nome",
        epoch_or_zero("_open").alias("time_open"), epoch_or_zero("_close").alias("time_close"),
        (F.col("QSTN_Tipo") == RANDOM_QUIZ).alias("is_random"),
        F.when(F.col("QSTN_Tipo") == RANDOM_QUIZ, F.col("_maxq")).alias("max_questions"),
        F.when(F.col("QSTN_Tipo").isin(QUIZ, RANDOM_QUIZ), F.lit("quiz"))
        .when(F.col("QSTN_Tipo") == SURVEY, F.lit("survey"))
        .when(F.col("QSTN_Tipo") == BANK, F.lit("question_bank")).alias("kind"))


def questionnaire_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questionnaires with names, open/close epochs, random settings and kind (quiz or survey)."""
    return questionnaires(Source(spark, source_dir).qs_risposta)


def question_bank_by_organisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question-bank questionnaires listed per community and organisation."""
    s = Source(spark, source_dir)
    q = questionnaires(s.qs_risposta).where(F.col("QSTN_Tipo") == BANK)
    c = s.comunita.select(F.col("CMNT_id").alias("QSGR_CMNT_Id"), "CMNT_nome", "CMNT_ORGN_id")
    return q.join(c, "QSGR_CMNT_Id", "left").select(
        "QSGR_CMNT_Id", "CMNT_nome", "CMNT_ORGN_id", "QSTN_Id", "QSML_Nome")


PAGE_SEPARATOR = "@@"


def build_questionnaire_pages(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Page names of each questionnaire version (language), in page order,
    joined by '@@', with the number of pages.  Blank names count as empty
    pages so that positions stay aligned with page numbers."""
    p = pages.join(versions, pages["QSPG_QSML_Id"] == versions["QSML_Id"], "inner")
    ordered = F.array_sort(F.collect_list(F.struct(
        "QSPG_NumeroPagina", "QSPG_Id", F.coalesce(strip_ws("QSPG_NomePagina"), F.lit("")).alias("name"))))
    return p.groupBy("QSML_QSTN_Id", "QSML_Id", "QSML_IdLingua").agg(
        F.concat_ws(PAGE_SEPARATOR, F.transform(ordered, lambda x: x["name"])).alias("pages"),
        F.count(F.lit(1)).alias("page_count"))


def questionnaire_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page names per questionnaire version of an extract that carries the page tables."""
    s = Source(spark, source_dir)
    return build_questionnaire_pages(s.table("qs_questionario_pagina"), s.table("qs_questionario_multilingua"))


def questions(qs: DataFrame) -> DataFrame:
    """Questions of each questionnaire, unique per (questionnaire, question, language).

    mandatory is 'y' when every finished attempt at the questionnaire answered
    the question (an unanswered question leaves no row), else 'n'."""
    finished = qs.where(F.col("RSQS_DataFine").isNotNull())
    n_att = finished.groupBy("RSQS_QSTN_Id").agg(F.countDistinct("RSQS_Id").alias("_att"))
    answered = finished.groupBy("RSQS_QSTN_Id", "DMND_Id").agg(F.countDistinct("RSQS_Id").alias("_ans"))
    q = qs.groupBy("RSQS_QSTN_Id", "DMND_Id", "DMML_IdLingua").agg(
        F.min("DMND_Tipo").alias("DMND_Tipo"), F.min("LKQD_NumeroDomanda").alias("LKQD_NumeroDomanda"),
        F.min("DMML_Testo").alias("DMML_Testo"))
    q = q.join(answered, ["RSQS_QSTN_Id", "DMND_Id"], "left").join(n_att, "RSQS_QSTN_Id", "left")
    mandatory = F.when(F.col("_att").isNotNull() & (F.col("_ans") == F.col("_att")), F.lit("y")).otherwise(F.lit("n"))
    return q.select(F.col("RSQS_QSTN_Id").alias("QSTN_Id"), "DMND_Id", "DMML_IdLingua", "DMND_Tipo",
                    "LKQD_NumeroDomanda", "DMML_Testo", F.lit(None).cast("int").alias("difficulty"),
                    mandatory.alias("mandatory"))


def question_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions with text, language, type, number, difficulty (not recorded: null) and a y/n mandatory flag."""
    return questions(Source(spark, source_dir).qs_risposta)


def options(qs: DataFrame, tipo: int) -> DataFrame:
    """Distinct options of questions of one kind, per questionnaire, question and language."""
    return qs.where((F.col("DMND_Tipo") == tipo) & F.col("NumeroOpzione").isNotNull()).groupBy(
        "RSQS_QSTN_Id", "DMND_Id", "DMML_IdLingua", "NumeroOpzione").agg(
        F.min("TestoOpzione").alias("TestoOpzione"), F.max("Peso").alias("Peso"),
        F.max("isCorretta").alias("isCorretta"))


def rating_question_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating questions with column headers (the values given) and option texts per language."""
    qs = Source(spark, source_dir).qs_risposta
    r = qs.where((F.col("DMND_Tipo") == RATING) & F.col("NumeroOpzione").isNotNull())
    g = r.groupBy(F.col("RSQS_QSTN_Id").alias("QSTN_Id"), "DMND_Id", "DMML_IdLingua").agg(
        F.array_sort(F.collect_set(F.struct("NumeroOpzione", strip_ws("TestoOpzione").alias("t")))).alias("_o"),
        F.array_sort(F.collect_set("Valore")).alias("_h"))
    return g.select("QSTN_Id", "DMND_Id", "DMML_IdLingua",
                    F.array_join(F.transform("_o", lambda x: x["t"]), "@@").alias("options"),
                    F.array_join(F.transform("_h", lambda v: v.cast("string")), "@@").alias("headers"))


def choice_question_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multiple-choice options with weights encoded as text$$weight and a correct/wrong flag."""
    o = options(Source(spark, source_dir).qs_risposta, CHOICE)
    weight = F.col("Peso") / F.lit(100.0)
    return o.select(
        F.col("RSQS_QSTN_Id").alias("QSTN_Id"), "DMND_Id", "DMML_IdLingua", "NumeroOpzione", "TestoOpzione",
        weight.alias("fraction"),
        F.concat(strip_ws("TestoOpzione"), F.lit("$$"), double_text(weight)).alias("answer"),
        F.when(F.col("isCorretta"), F.lit("correct")).otherwise(F.lit("wrong")).alias("flag"))


def dropdown_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop-down questions with options in order, each as text%weight%; the %0% markers are
    removed unless some option of the question has weight 100."""
    o = options(Source(spark, source_dir).qs_risposta, DROPDOWN)
    g = o.groupBy(F.col("RSQS_QSTN_Id").alias("QSTN_Id"), "DMND_Id", "DMML_IdLingua").agg(
        F.array_sort(F.collect_list(F.struct("NumeroOpzione", strip_ws("TestoOpzione").alias("t"),
                                             F.col("Peso").cast("int").alias("w")))).alias("_o"),
        F.max("Peso").alias("_top"))
    keep_zero = F.col("_top") >= 100

    def token(x: Column) -> Column:
        marked = F.concat(x["t"], F.lit("%"), x["w"].cast("string"), F.lit("%"))
        return F.when(~keep_zero & (x["w"] == 0), x["t"]).otherwise(marked)

    return g.select("QSTN_Id", "DMND_Id", "DMML_IdLingua", F.array_join(F.transform("_o", token), "\n").alias("options"))


def numeric_text_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short-answer (free text) and numeric questions of each questionnaire."""
    q = questions(Source(spark, source_dir).qs_risposta)
    return q.where(F.col("DMND_Tipo").isin(NUMBER, TEXT)).select(
        "QSTN_Id", "DMND_Id", "DMML_IdLingua", "DMND_Tipo", "LKQD_NumeroDomanda", "DMML_Testo")


def question_key(text: Column, question_id: Column) -> Column:
    """Name of a question on the target: its text's first 20 characters without tags, '_', its id.

    Banks create questions under this name, and attempts ask for them by it."""
    start = F.regexp_replace(F.substring(F.coalesce(text, F.lit("")), 1, 20), "<[^>]*(>|$)", "")
    return F.concat(strip_ws(start), F.lit("_"), question_id.cast("string"))


def question_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question creation requests per kind: drop-down options, choice answers, rating headers,
    one parameter row per option, keyed by the text-and-id question key."""
    qs = Source(spark, source_dir).qs_risposta
    q = qs.groupBy("RSQS_QSTN_Id", "DMND_Id", "DMML_IdLingua").agg(
        F.min("DMND_Tipo").alias("DMND_Tipo"), F.min("DMML_Testo").alias("DMML_Testo"))
    q = q.withColumn("question_key", question_key(F.col("DMML_Testo"), F.col("DMND_Id")))
    opts = qs.where(F.col("DMND_Tipo").isin(CHOICE, DROPDOWN, RATING) & F.col("NumeroOpzione").isNotNull()).groupBy(
        "RSQS_QSTN_Id", "DMND_Id", "DMML_IdLingua", "NumeroOpzione").agg(
        F.min("TestoOpzione").alias("t"), F.max("Peso").alias("w"), F.max("Valore").alias("v"))
    j = opts.join(q, ["RSQS_QSTN_Id", "DMND_Id", "DMML_IdLingua"], "inner")
    endpoint = (F.when(F.col("DMND_Tipo") == DROPDOWN, F.lit("dropdown_options"))
                .when(F.col("DMND_Tipo") == CHOICE, F.lit("choice_answers"))
                .otherwise(F.lit("rating_headers")))
    value = (F.when(F.col("DMND_Tipo") == CHOICE, F.concat(strip_ws("t"), F.lit("$$"), double_text(F.col("w") / 100.0)))
             .otherwise(strip_ws("t")))
    return j.select(endpoint.alias("endpoint"), F.col("RSQS_QSTN_Id").alias("QSTN_Id"), "DMML_IdLingua",
                    "question_key", F.format_string("options[%d]", F.col("NumeroOpzione") - 1).alias("param"),
                    value.alias("value"))


def random_quiz_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random quiz creation requests: the question library (random draw source) mapped to the
    target category of its community, and the maximum number of questions drawn."""
    s = Source(spark, source_dir)
    q = questionnaires(s.qs_risposta).where(F.col("QSTN_Tipo") == RANDOM_QUIZ)
    libs = s.qs_risposta.where(F.col("RSQS_QSRD_Id").isNotNull()).groupBy(
        F.col("RSQS_QSTN_Id").alias("QSTN_Id")).agg(F.countDistinct("RSQS_QSRD_Id").alias("draws"))
    return q.join(libs, "QSTN_Id", "left").select(
        "QSTN_Id", "QSML_Nome", F.col("QSGR_CMNT_Id").alias("category_idnumber"), "max_questions",
        F.coalesce("draws", F.lit(0).cast("long")).alias("draws"))


def container_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One container course per community whose questionnaires are not placed in
    any path, with its contents: one row per (container course, questionnaire),
    so a community with very many loose questionnaires is never gathered into
    one row."""
    s = Source(spark, source_dir)
    return build_container_courses(s.qs_risposta, s.ep_subactivity, s.comunita)


def build_container_courses(qs_risposta: DataFrame, ep_subactivity: DataFrame, comunita: DataFrame) -> DataFrame:
    q = questionnaires(qs_risposta).where(F.col("QSTN_Tipo").isin(SURVEY, QUIZ, RANDOM_QUIZ))
    placed = ep_subactivity.where(F.col("IdModule") == 30).select(F.col("IdObjectLong").alias("QSTN_Id"))
    loose = q.join(placed, "QSTN_Id", "left_anti").select(
        F.col("QSGR_CMNT_Id").alias("IdCommunity"), "QSTN_Id", "QSTN_Tipo")
    c = comunita.select(F.col("CMNT_id").alias("IdCommunity"), "CMNT_nome")
    out = loose.join(c, "IdCommunity", "inner")
    return out.select("IdCommunity", F.concat(strip_ws("CMNT_nome"), F.lit(" - questionari")).alias("name"),
                      F.concat(F.col("IdCommunity").cast("string"), F.lit("_container")).alias("shortname"),
                      "QSTN_Id", "QSTN_Tipo")


# Reference SQL (DuckDB dialect) for the questionnaire queries.
LAST_ATTEMPTS_SQL = r"""
SELECT RSQS_PRSN_Id, RSQS_QSTN_Id, RSQS_Id, RSQS_DataInizio, RSQS_DataFine FROM qs_risposta
WHERE RSQS_IndirizzoIPEnd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY RSQS_PRSN_Id, RSQS_QSTN_Id ORDER BY RSQS_DataInizio DESC, RSQS_Id DESC, RSQS_DataFine DESC NULLS LAST) = 1
"""

REPEATED_ATTEMPTS_SQL = r"""
SELECT RSQS_QSTN_Id, RSQS_PRSN_Id, count(DISTINCT RSQS_Id) AS attempts FROM qs_risposta
GROUP BY ALL HAVING count(DISTINCT RSQS_Id) > 2
"""

RANDOM_QUIZ_ANSWERS_SQL = r"""
SELECT RSQS_QSTN_Id, RSQS_PRSN_Id, LKQD_NumeroDomanda, DMND_Id, DMND_Tipo, RSQS_Id,
  coalesce((epoch_ms(RSQS_DataInizio) // 1000), 0) AS time_start, coalesce((epoch_ms(RSQS_DataFine) // 1000), 0) AS time_end
FROM qs_risposta
WHERE RSQS_QSRD_Id IS NOT NULL AND RSQS_Id IN (SELECT RSQS_Id FROM (""" + LAST_ATTEMPTS_SQL + r"""))
QUALIFY row_number() OVER (PARTITION BY RSQS_QSTN_Id, RSQS_PRSN_Id, LKQD_NumeroDomanda
                           ORDER BY DMND_Id, DMND_Tipo NULLS FIRST, RSQS_Id NULLS FIRST) = 1
"""

SURVEY_ANSWERS_SQL = r"""
SELECT RSQS_Id, DMND_Id, min(RSQS_QSTN_Id) AS RSQS_QSTN_Id, min(RSQS_PRSN_Id) AS RSQS_PRSN_Id, min(DMND_Tipo) AS DMND_Tipo,
  min(LKQD_NumeroDomanda) AS LKQD_NumeroDomanda, coalesce((epoch_ms(min(RSQS_DataFine)) // 1000), 0) AS time_start,
  coalesce((epoch_ms(min(RSQS_DataFine)) // 1000), 0) AS time_end
FROM qs_risposta WHERE RSQS_QSRD_Id IS NULL AND RSQS_DataFine IS NOT NULL GROUP BY RSQS_Id, DMND_Id
"""

ANSWER_EXPORT_SQL = r"""
SELECT DISTINCT RSQS_Id, DMND_Id, NumeroOpzione, DMND_Tipo,
  CASE DMND_Tipo WHEN 3 THEN coalesce(TestoLibero, TestoOpzione) WHEN 4 THEN TestoOpzione
    WHEN 1 THEN TestoOpzione || '@@@' || CAST(Valore AS VARCHAR) WHEN 5 THEN TestoLibero
    WHEN 2 THEN CAST(Numero AS VARCHAR) END AS answer
FROM qs_risposta
"""

QUIZ_ATTEMPT_PLAN_SQL = r"""
SELECT RSQS_Id, DMND_Id, NumeroOpzione, RSQS_PRSN_Id, RSQS_QSTN_Id, LKQD_NumeroDomanda,
  NumeroOpzione - 1 AS choice, CASE WHEN DMND_Tipo = 3 THEN isCorretta END AS correct
FROM qs_risposta WHERE QSTN_Tipo IN (5, 7) AND RSQS_DataFine IS NOT NULL AND NumeroOpzione IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY RSQS_Id, DMND_Id, NumeroOpzione
  ORDER BY RSQS_PRSN_Id NULLS FIRST, RSQS_QSTN_Id NULLS FIRST, LKQD_NumeroDomanda NULLS FIRST, correct NULLS FIRST) = 1
"""

SURVEY_RESPONSES_SQL = r"""
WITH r AS (
  SELECT *, regexp_replace(TestoOpzione, '^\s+|\s+$', '', 'g') AS opt FROM qs_risposta WHERE QSTN_Tipo = 0 AND RSQS_DataFine IS NOT NULL
), p AS (
  SELECT DISTINCT RSQS_Id, DMND_Id, DMND_Tipo, NumeroOpzione AS n, CASE DMND_Tipo WHEN 3 THEN opt WHEN 4 THEN opt
    WHEN 1 THEN opt || '@@@' || CAST(Valore AS VARCHAR) WHEN 5 THEN TestoLibero WHEN 2 THEN CAST(Numero AS VARCHAR) END AS part
  FROM r
), o AS (
  SELECT RSQS_Id, DMND_Id, part, n FROM p WHERE DMND_Tipo NOT IN (3, 4) AND part IS NOT NULL
  UNION ALL SELECT RSQS_Id, DMND_Id, part, min(n) FROM p WHERE DMND_Tipo IN (3, 4) AND part IS NOT NULL GROUP BY ALL
), v AS (SELECT RSQS_Id, DMND_Id, string_agg(part, ';;;' ORDER BY n NULLS LAST, part) AS value FROM o GROUP BY ALL)
SELECT RSQS_Id, DMND_Id, min(RSQS_PRSN_Id) AS RSQS_PRSN_Id, min(RSQS_QSTN_Id) AS RSQS_QSTN_Id, min(DMND_Tipo) AS DMND_Tipo, coalesce(any_value(value), '') AS value
FROM r LEFT JOIN v USING (RSQS_Id, DMND_Id) GROUP BY ALL
"""


def quiz_attempt_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt start, answer and finish requests per finished quiz attempt."""
    s = Source(spark, source_dir)
    return quiz_attempt_requests(quiz_attempt_plan(spark, source_dir), attempts_of_accounts(s.qs_risposta, s.persona), question_keys(s.qs_risposta))


def survey_response_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """One response request per finished survey attempt."""
    s = Source(spark, source_dir)
    return survey_response_requests(build_survey_responses(s.qs_risposta), attempts_of_accounts(s.qs_risposta, s.persona))
