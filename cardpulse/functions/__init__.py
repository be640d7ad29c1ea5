"""Column expressions: cleaning, parsing, flags, tiers and rate arithmetic."""

from cardpulse.functions.declines import (
    HARD_DECLINE_CLASS_OF,
    HARD_DECLINE_PATTERNS,
    contains_any,
    hard_decline_classes,
    is_hard_decline,
)
from cardpulse.functions.flags import (
    amount_tier,
    coarse_tier,
    hour_bucket,
    is_approved,
    is_cron_gateway,
    is_cron_gateway_or_hour,
    is_terminal,
    transaction_is_cron,
)
from cardpulse.functions.rates import money_sum, pct, ratio, round3, rounded_pct
from cardpulse.functions.text import STRIP_PATTERN, clean_text, normalize_bin, strip_text
from cardpulse.functions.timeparse import parse_utc_time, time_text, utc_date, utc_hour

__all__ = [
    "HARD_DECLINE_CLASS_OF",
    "HARD_DECLINE_PATTERNS",
    "STRIP_PATTERN",
    "amount_tier",
    "clean_text",
    "coarse_tier",
    "contains_any",
    "hard_decline_classes",
    "hour_bucket",
    "is_approved",
    "is_cron_gateway",
    "is_cron_gateway_or_hour",
    "is_hard_decline",
    "is_terminal",
    "money_sum",
    "normalize_bin",
    "parse_utc_time",
    "pct",
    "ratio",
    "round3",
    "rounded_pct",
    "strip_text",
    "time_text",
    "transaction_is_cron",
    "utc_date",
    "utc_hour",
]
