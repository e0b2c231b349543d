"""Time helpers: epochs, durations and tracking-record time texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trasloco.functions.text import col_of, strip_ws


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00, reading a zone-less timestamp as UTC."""
    return F.unix_timestamp(col_of(c))


def epoch_or_zero(c: Column | str) -> Column:
    return F.coalesce(epoch_seconds(c), F.lit(0).cast("long"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return epoch_seconds(end) - epoch_seconds(start)


# Tracking records store durations as 'PT<h>H<m>M<s>S' or 'h:mm:ss'.
_ISO = r"\APT([0-9]+)H([0-9]+)M([0-9]+)(?:\.([0-9]+))?S\z"
_CLOCK = r"\A([0-9]+):([0-9]+):([0-9]+)(?:\.([0-9]+))?\z"


def duration_micros(c: Column | str) -> Column:
    """Duration text as whole microseconds (long); null when unreadable."""
    t = strip_ws(c)

    def parts(pattern: str) -> Column:
        h = F.regexp_extract(t, pattern, 1).cast("long")
        m = F.regexp_extract(t, pattern, 2).cast("long")
        s = F.regexp_extract(t, pattern, 3).cast("long")
        frac = F.regexp_extract(t, pattern, 4)
        # fraction of a second rounded to microseconds
        frac_us = F.round(F.concat(F.lit("0."), F.when(frac == "", F.lit("0")).otherwise(frac))
                          .cast("decimal(38,18)") * F.lit(1000000), 0).cast("long")
        return ((h * 3600 + m * 60 + s) * F.lit(1000000).cast("long")) + frac_us

    return F.when(t.rlike(_ISO), parts(_ISO)).when(t.rlike(_CLOCK), parts(_CLOCK))


def clock_text(micros: Column) -> Column:
    """Microseconds written as 'h:mm:ss' with '.ffffff' when the fraction is non-zero."""
    secs = F.floor(micros / F.lit(1000000))
    frac = micros - secs * F.lit(1000000)
    h = F.floor(secs / 3600)
    m = F.floor((secs - h * 3600) / 60)
    s = secs - h * 3600 - m * 60
    base = F.format_string("%d:%02d:%02d", h, m, s)
    return F.when(micros.isNull(), F.lit(None).cast("string")).when(
        frac == 0, base).otherwise(F.concat(base, F.format_string(".%06d", frac)))
