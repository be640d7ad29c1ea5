"""Hard declines: errors that no retry can recover."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hard-decline substrings. An error is a hard decline when its cleaned
# text contains any of them literally; no other spelling counts.
HARD_DECLINE_PATTERNS = [
    "insufficient funds",
    "insufficient_funds",
    "the card doesn't have sufficient funds",
    "fondos insuficientes",
    "fraud risk detected",
    "card country not authorized",
    "exceeded max attempts",
    "the card was reported as lost",
    "the card has expired",
    "expired card",
    "expired_card",
]

# The defect each pattern names, used to count spellings per defect.
HARD_DECLINE_CLASS_OF = {
    "insufficient funds": "funds",
    "insufficient_funds": "funds",
    "the card doesn't have sufficient funds": "funds",
    "fondos insuficientes": "funds",
    "fraud risk detected": "fraud",
    "card country not authorized": "country",
    "exceeded max attempts": "limit",
    "the card was reported as lost": "lost",
    "the card has expired": "expired",
    "expired card": "expired",
    "expired_card": "expired",
}


def contains_any(text: Column, patterns: list[str]) -> Column:
    """True when the text contains any pattern literally; null text gives false."""
    hit = None
    for p in patterns:
        test = text.contains(F.lit(p))
        hit = test if hit is None else hit | test
    return F.coalesce(hit, F.lit(False))


def is_hard_decline(cleaned_error: Column, patterns: list[str] | None = None) -> Column:
    return contains_any(cleaned_error, HARD_DECLINE_PATTERNS if patterns is None else patterns)


def hard_decline_classes(cleaned_error: Column) -> Column:
    """Array of the defect names whose patterns the text contains."""
    classes: dict[str, list[str]] = {}
    for pattern in HARD_DECLINE_PATTERNS:
        classes.setdefault(HARD_DECLINE_CLASS_OF[pattern], []).append(pattern)
    return F.array_compact(
        F.array(*[F.when(contains_any(cleaned_error, pats), F.lit(name)) for name, pats in classes.items()])
    )
