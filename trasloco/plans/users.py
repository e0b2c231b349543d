"""User accounts for the target platform.

People are cleaned (username from the login or, failing that, the tax code;
trimmed lower-cased e-mail that must be valid) and de-duplicated in two
passes: newest last login per username, then per e-mail among the
survivors.  Each pass is a ``max(struct)`` aggregation, reduced map-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.functions.text import (
    email_is_valid,
    is_blank,
    normalise_lower,
    remove_all_ws,
    strip_ws,
    tax_code_is_valid,
)
from trasloco.operators.dedup import keep_max
from trasloco.operators.numbering import with_blocks
from trasloco.operators.outbox import outbox
from trasloco.sources.handoff import read_csv, scratch_folder, write_csv
from trasloco.sources.tables import Source

ACCOUNT_COLUMNS = ["PRSN_id", "username", "firstname", "lastname", "codice_fiscale", "email",
                   "lang", "city", "phone1", "phone2"]


def account_candidates(persona: DataFrame) -> DataFrame:
    """People with a usable username and a valid e-mail, normalised."""
    login = normalise_lower("PRSN_login")
    username = F.when(~is_blank(login), login).otherwise(normalise_lower("PRSN_codFiscale"))
    email = normalise_lower("PRSN_mail")
    return (
        persona.withColumn("username", username)
        .withColumn("email", email)
        .where(~is_blank("username") & email_is_valid("email"))
    )


def _newest_first(df: DataFrame, key: str) -> DataFrame:
    order = [F.col("PRSN_ultimoCollegamento"), -F.col("PRSN_id")]
    return keep_max(df, [key], order)


def build_accounts(persona: DataFrame) -> DataFrame:
    """One account per kept person: newest last login per username, then per e-mail."""
    cand = account_candidates(persona)
    by_user = _newest_first(cand, "username")
    by_mail = _newest_first(by_user, "email")
    return by_mail.select(
        "PRSN_id", "username",
        F.col("PRSN_nome").alias("firstname"), F.col("PRSN_cognome").alias("lastname"),
        F.col("PRSN_codFiscale").alias("codice_fiscale"), "email",
        F.col("PRSN_LNGU_id").alias("lang"), F.col("PRSN_citta").alias("city"),
        F.col("PRSN_telefono1").alias("phone1"), F.col("PRSN_cellulare").alias("phone2"),
    )


def account_keys(persona: DataFrame) -> DataFrame:
    """(PRSN_id, username, email) of each kept person, by the same two passes
    as ``build_accounts`` run on the four columns they need.  Jobs that only
    need to know who has an account use this: the two shuffles then carry
    narrow rows instead of whole person records."""
    cand = account_candidates(persona).select("PRSN_id", "username", "email", "PRSN_ultimoCollegamento")
    by_user = _newest_first(cand, "username")
    by_mail = _newest_first(by_user, "email")
    return by_mail.select("PRSN_id", "username", "email")


def build_duplicates(persona: DataFrame) -> DataFrame:
    """Candidates that lose the de-duplication, for manual review."""
    cand = account_candidates(persona).select("PRSN_id", "username", "email")
    kept = account_keys(persona).select("PRSN_id")
    return cand.join(kept, "PRSN_id", "left_anti")


def build_account_links(persona: DataFrame) -> DataFrame:
    """For each person who loses the de-duplication, the account that was kept.

    It is the account with the same username, else the one with the same
    e-mail.  Failing both, the person lost to someone with the same username
    who then lost to another by e-mail: that last one's account is taken."""
    people = account_candidates(persona).select("PRSN_id", "username", "email", "PRSN_ultimoCollegamento")
    first_pass = _newest_first(people, "username").select("username", F.col("email").alias("_chain"))
    accounts = account_keys(persona)
    found = people.join(accounts, "PRSN_id", "left_anti").join(first_pass, "username", "left")
    for link, key in (("username", "username"), ("email", "email"), ("chain", "_chain")):
        kept = accounts.select(F.col("username" if key == "username" else "email").alias(key),
                               F.struct("PRSN_id", "username", F.lit(link).alias("link")).alias(f"_by_{link}"))
        found = found.join(kept, key, "left")
    kept = F.coalesce("_by_username", "_by_email", "_by_chain")
    return found.select("PRSN_id", kept["PRSN_id"].alias("account_PRSN_id"), kept["username"].alias("account_username"),
                        kept["link"].alias("link"))


def duplicate_account_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The kept account of each person who loses the de-duplication, so that their history can follow."""
    return build_account_links(Source(spark, source_dir).persona)


def account_of_person(persona: DataFrame) -> DataFrame:
    """(PRSN_id, account_PRSN_id, account_username) of everyone with an account, their own or a merged one."""
    own = account_keys(persona).select("PRSN_id", F.col("PRSN_id").alias("account_PRSN_id"), F.col("username").alias("account_username"))
    return own.unionByName(build_account_links(persona).drop("link"))


def user_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, de-duplicated accounts: one per person kept."""
    return build_accounts(Source(spark, source_dir).persona)


def user_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with a usable username and valid e-mail who lose the de-duplication."""
    return build_duplicates(Source(spark, source_dir).persona)


def email_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person's normalised e-mail and whether it is valid."""
    p = Source(spark, source_dir).persona
    email = normalise_lower("PRSN_mail")
    return p.select("PRSN_id", email.alias("email")).withColumn("valid", email_is_valid("email"))


def tax_code_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person's tax code, trimmed and upper-cased, checked against the national pattern."""
    p = Source(spark, source_dir).persona
    code = F.upper(strip_ws("PRSN_codFiscale"))
    return p.select("PRSN_id", code.alias("tax_code")).withColumn("valid", tax_code_is_valid("tax_code"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blanks (text columns) and distinct non-null values."""
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                 F.lit(c in text_cols).alias("is_text"))
        for c in df.columns
    ]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    blank = long["is_text"] & long["value"].isNotNull() & is_blank(long["value"])
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(blank, 1)).alias("blanks"),
        F.countDistinct("value").alias("distinct"),
    )


def persona_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the people table before migration."""
    return column_profile(Source(spark, source_dir).persona)


def _existing_usernames(spark: SparkSession, existing: DataFrame | Iterable[str] | None) -> DataFrame | None:
    if existing is None:
        return None
    if isinstance(existing, DataFrame):
        return existing.select(F.col("username").cast("string").alias("username"))
    return spark.createDataFrame([(u,) for u in existing], "username string")


def build_create_plan(accounts: DataFrame, domain: str = "ente-fittizio.org",
                      existing: DataFrame | None = None, block_size: int = 100) -> DataFrame:
    """Accounts not yet on the target, numbered by (login, PRSN_id) into blocks."""
    todo = accounts if existing is None else accounts.join(existing, "username", "left_anti")
    plan = todo.select(
        "PRSN_id", remove_all_ws("username").alias("login"), "firstname", "lastname", "email",
        F.lower("email").endswith("@" + domain.lower()).alias("institution"),
    )
    return with_blocks(plan, [], ["login", "PRSN_id"], block_size, "block_id", "idx")


def user_create_plan(spark: SparkSession, source_dir: str, domain: str = "ente-fittizio.org",
                     existing: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Accounts to create on the target in numbered blocks of 100."""
    accounts = build_accounts(Source(spark, source_dir).persona)
    return build_create_plan(accounts, domain, _existing_usernames(spark, existing))


def build_create_outbox(plan: DataFrame, password: str | None) -> DataFrame:
    fields = {
        "username": F.col("login"),
        "password": F.lit(password).cast("string"),
        "firstname": F.coalesce(F.col("firstname"), F.lit("")),
        "lastname": F.coalesce(F.col("lastname"), F.lit("")),
        "email": F.col("email"),
        "auth": F.lit("manual"),
        "idnumber": F.col("PRSN_id").cast("string"),
        "institution": F.when(F.col("institution"), F.lit("1")).otherwise(F.lit("0")),
    }
    return outbox(plan, "core_user_create_users", "users", "block_id", "idx", fields)


def user_create_outbox(spark: SparkSession, source_dir: str, password: str | None = None,
                       domain: str = "ente-fittizio.org",
                       existing: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """One parameter row per field per account to create, grouped by block.
    ``password`` is supplied by the caller (null leaves it for the loader)."""
    plan = user_create_plan(spark, source_dir, domain, existing)
    return build_create_outbox(plan, password)


def handoff_csv_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the account table as header CSV for the loader and read it back."""
    accounts = build_accounts(Source(spark, source_dir).persona)
    path = out_dir or scratch_folder(spark, "users_csv")
    write_csv(accounts, path)
    return read_csv(spark, path, accounts.schema)


def join_receipts(accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Append the target id from creation receipts (id, username, email):
    matched by username, else by e-mail.  A receipt key seen twice keeps the
    smallest id."""
    by_user = receipts.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.min("id").alias("_id_user"))
    by_mail = receipts.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min("id").alias("_id_mail"))
    out = accounts.join(by_user, "username", "left").join(by_mail, "email", "left")
    out = out.withColumn("target_user_id", F.coalesce("_id_user", "_id_mail"))
    return out.select(*accounts.columns, "target_user_id")


def build_users_to_delete(accounts: DataFrame, target_accounts: DataFrame, block_size: int = 100) -> DataFrame:
    """Target accounts (id, username) of our users, in blocks for deletion."""
    present = target_accounts.join(accounts.select("username"), "username", "left_semi")
    present = present.select(F.col("id").alias("target_user_id"), "username")
    return with_blocks(present, [], ["target_user_id"], block_size, "block_id", "idx")


# Reference SQL (DuckDB dialect) stating what the account queries return.
_ACCOUNT_CANDIDATES_SQL = r"""
WITH n AS (
  SELECT *,
    lower(regexp_replace(PRSN_login, '^\s+|\s+$', '', 'g')) AS l,
    lower(regexp_replace(PRSN_codFiscale, '^\s+|\s+$', '', 'g')) AS t,
    lower(regexp_replace(PRSN_mail, '^\s+|\s+$', '', 'g')) AS email
  FROM persona
), c AS (
  SELECT *, CASE WHEN l IS NULL OR l = '' THEN t ELSE l END AS username FROM n
)
SELECT * FROM c
WHERE username IS NOT NULL AND username <> ''
  AND email IS NOT NULL
  AND regexp_full_match(email, '\b[A-Za-z0-9._%&''+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b')
"""

USER_ACCOUNTS_SQL = r"""
WITH cand AS (""" + _ACCOUNT_CANDIDATES_SQL + r"""),
u AS (
  SELECT * FROM cand QUALIFY row_number() OVER (
    PARTITION BY username ORDER BY PRSN_ultimoCollegamento DESC NULLS LAST, PRSN_id) = 1
), e AS (
  SELECT * FROM u QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY PRSN_ultimoCollegamento DESC NULLS LAST, PRSN_id) = 1
)
SELECT PRSN_id, username, PRSN_nome AS firstname, PRSN_cognome AS lastname,
       PRSN_codFiscale AS codice_fiscale, email, PRSN_LNGU_id AS lang, PRSN_citta AS city,
       PRSN_telefono1 AS phone1, PRSN_cellulare AS phone2
FROM e
"""

USER_DUPLICATES_SQL = r"""
WITH cand AS (""" + _ACCOUNT_CANDIDATES_SQL + r"""), acc AS (""" + USER_ACCOUNTS_SQL + r""")
SELECT PRSN_id, username, email FROM cand WHERE PRSN_id NOT IN (SELECT PRSN_id FROM acc)
"""

EMAIL_CHECK_SQL = r"""
SELECT PRSN_id, email,
  coalesce(regexp_full_match(email, '\b[A-Za-z0-9._%&''+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b'), false) AS valid
FROM (SELECT PRSN_id, lower(regexp_replace(PRSN_mail, '^\s+|\s+$', '', 'g')) AS email FROM persona)
"""

TAX_CODE_CHECK_SQL = r"""
SELECT PRSN_id, tax_code,
  coalesce(regexp_full_match(tax_code, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]'), false) AS valid
FROM (SELECT PRSN_id, upper(regexp_replace(PRSN_codFiscale, '^\s+|\s+$', '', 'g')) AS tax_code FROM persona)
"""


def build_pending_blocks(courses: DataFrame, created: DataFrame) -> DataFrame:
    """Courses already created on the target (``created``: IdCommunity, Id_Path,
    target_id, blocks_loaded) whose content blocks are still to load."""
    c = created.where(F.col("target_id").isNotNull() & ~F.coalesce(F.col("blocks_loaded"), F.lit(False)))
    return courses.join(c.select("IdCommunity", "Id_Path", "target_id"), ["IdCommunity", "Id_Path"], "inner").select(
        "IdCommunity", "Id_Path", "shortname", "target_id")

USER_CREATE_PLAN_SQL = r"""
WITH acc AS (""" + USER_ACCOUNTS_SQL + r"""), p AS (
  SELECT PRSN_id, regexp_replace(username, '\s', '', 'g') AS login, firstname, lastname, email,
    lower(email) LIKE '%@ente-fittizio.org' AS institution FROM acc
)
SELECT *, CAST((row_number() OVER (ORDER BY login, PRSN_id) - 1) // 100 AS INTEGER) AS block_id,
  CAST((row_number() OVER (ORDER BY login, PRSN_id) - 1) % 100 AS INTEGER) AS idx
FROM p
"""

USER_CREATE_OUTBOX_SQL = r"""
WITH p AS (""" + USER_CREATE_PLAN_SQL + r""")
SELECT 'core_user_create_users' AS endpoint, block_id, 'users[' || idx || '][' || f.field || ']' AS param, f.value
FROM p, LATERAL (VALUES
  ('username', login), ('password', NULL::VARCHAR), ('firstname', coalesce(firstname, '')),
  ('lastname', coalesce(lastname, '')), ('email', email), ('auth', 'manual'), ('idnumber', PRSN_id::VARCHAR),
  ('institution', CASE WHEN institution THEN '1' ELSE '0' END)) AS f(field, value)
"""


def _profile_sql() -> str:
    from trasloco.sources.schemas import SCHEMAS
    parts = []
    for f in SCHEMAS["persona"].fields:
        c = f.name
        text = f.dataType.simpleString() == "string"
        blanks = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_replace({c}, '\\s', '', 'g') = '')"
                  if text else "0")
        parts.append(f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                     f"{blanks} AS blanks, count(DISTINCT {c}) AS \"distinct\" FROM persona")
    return "\nUNION ALL\n".join(parts)


PERSONA_PROFILE_SQL = _profile_sql()
