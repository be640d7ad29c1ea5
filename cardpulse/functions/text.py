"""Text cleaning expressions shared by every job.

Raw exports carry padding of every kind: tabs, no-break spaces, ideographic
spaces and the ASCII separator controls U+001C-U+001F. Spark's ``trim`` only
removes the plain space, so cleaning strips an explicit character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of a text value: the Unicode whitespace set
# (tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham mark, en quad through hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space) plus the four separator controls U+001C-U+001F.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# The same characters as a plain set, for Spark's character-set trim, which
# is about twice as fast as the equivalent regular expression.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove outer whitespace; inner characters stay."""
    return F.btrim(_as_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Strip, lower-case and turn an empty result into null."""
    return F.nullif(F.lower(strip_text(c)), F.lit(""))


def normalize_bin(c: Column | str) -> Column:
    """Card prefix as a string: strip, drop one trailing '.0', blank to null."""
    stripped = F.regexp_replace(strip_text(c), r"\.0$", "")
    return F.nullif(stripped, F.lit(""))
