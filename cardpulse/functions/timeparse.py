"""Event-time parsing.

The log writes 'yyyy-MM-dd HH:mm:ss[.fff] UTC'; a few rows use an ISO 'T'
form, and some are junk. Only the accepted layouts are parsed; anything else
becomes null instead of failing the job. The offset is written into the text
before parsing, so the instant does not depend on the session time zone, and
hour and date are read from the validated text for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.functions.text import strip_text

# Accepted layouts after removing outer whitespace and a trailing ' UTC':
# 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss', an optional fraction of 1-6
# digits, and for the T form an optional 'Z'.
ACCEPTED_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
    r"|T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?Z?)$"
)


def time_text(c: Column | str) -> Column:
    """The timestamp text without outer whitespace and trailing ' UTC'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(strip_text(col), " UTC$", "")


def parse_utc_time(c: Column | str) -> Column:
    """UTC instant of an accepted time text; null for anything else."""
    return parse_time_text(time_text(c))


def parse_time_text(text: Column) -> Column:
    """Like ``parse_utc_time`` for text already stripped by ``time_text``."""
    canonical = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    parsed = F.try_to_timestamp(
        F.concat(canonical, F.lit(" +0000")),
        F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"),
    )
    return F.when(text.rlike(ACCEPTED_TIME_PATTERN), parsed)


def utc_hour(text: Column, parsed: Column) -> Column:
    """Hour 0-23 in UTC, read from the text of a parsed time."""
    return F.when(parsed.isNotNull(), F.substring(text, 12, 2).cast("int"))


def utc_date(text: Column, parsed: Column) -> Column:
    """UTC calendar date, read from the text of a parsed time."""
    return F.when(parsed.isNotNull(), F.to_date(F.substring(text, 1, 10)))


def has_fraction(text: Column) -> Column:
    return text.rlike(r"\.\d{1,6}Z?$")
