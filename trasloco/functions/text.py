"""Column functions for text cleaning and checks.

All functions take and return ``Column`` expressions built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# ASCII file, group, record and unit separators.
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)\A{_WS}+|{_WS}+\z"

# A valid e-mail matches this pattern in full (word boundaries at both ends).
EMAIL_PATTERN = r"\b[A-Za-z0-9._%&'+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"
_EMAIL_FULL = rf"\A{EMAIL_PATTERN}\z"

# National tax code: six letters, two digits, a letter, two digits, a letter,
# three digits, a letter.
_TAX_CODE_FULL = r"\A[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def normalise_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(strip_ws(c))


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c), c)


def email_is_valid(c: Column | str) -> Column:
    """Full-match e-mail check; false for null."""
    c = col_of(c)
    return F.coalesce(c.rlike(_EMAIL_FULL), F.lit(False))


def tax_code_is_valid(c: Column | str) -> Column:
    """Full-match national tax-code check on already upper-cased text; false for null."""
    c = col_of(c)
    return F.coalesce(c.rlike(_TAX_CODE_FULL), F.lit(False))


def remove_all_ws(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"(?U)[\s\x1c-\x1f]+", "")


def quote_fix(c: Column | str) -> Column:
    """Double quotes become single quotes (the target's CSV loader chokes on them)."""
    return F.replace(col_of(c), F.lit('"'), F.lit("'"))


def short_name(name: Column | str, community: Column | str, path: Column | str | None = None) -> Column:
    """Course short name.

    The name is split on single spaces; of the first four pieces each keeps
    its first three characters with every run of characters that are not
    Unicode letters or digits replaced by '_'; the pieces are joined with '_'
    and '_<community>' (and '_<path>' for path courses) is appended.
    """
    pieces = F.slice(F.split(col_of(name), " ", -1), 1, 4)
    short = F.transform(pieces, lambda w: F.regexp_replace(F.substring(w, 1, 3), r"[^\p{L}\p{N}]+", "_"))
    out = F.concat(F.array_join(short, "_"), F.lit("_"), col_of(community).cast("string"))
    if path is not None:
        out = F.concat(out, F.lit("_"), col_of(path).cast("string"))
    return out


def first_digit_run(c: Column | str) -> Column:
    """The first run of ASCII digits in the text, null when there is none."""
    found = F.regexp_extract(col_of(c), r"[0-9]+", 0)
    return F.when(found != F.lit(""), found)


def double_text(c: Column | str) -> Column:
    """A double written as the shortest decimal that reads back to the same
    value, in plain (not scientific) notation with at least one digit after
    the point: 50.0, 12.25, 10000000.0, 0.00001.
    """
    s = col_of(c).cast("string")
    neg = s.startswith("-")
    body = F.when(neg, F.substring(s, 2, 400)).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"0+$", "")
    digits = F.when(digits == F.lit(""), F.lit("0")).otherwise(digits)
    int_part = F.rpad(digits, exp + 1, "0")
    frac = F.substring(digits, exp + 2, 400)
    pos_exp = F.concat(int_part, F.lit("."), F.when(frac == F.lit(""), F.lit("0")).otherwise(frac))
    neg_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci = F.when(exp >= 0, pos_exp).otherwise(neg_exp)
    plain = F.when(body.contains("E"), sci).otherwise(body)
    special = s.isin("NaN", "Infinity", "-Infinity")
    return F.when(s.isNull(), F.lit(None).cast("string")).when(special, s).otherwise(
        F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), plain)
    )
