"""Row-level flags and categories of payment attempts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gateway substrings that mark unattended batch collection.
BATCH_GATEWAY_SUBSTRINGS = ["cron", "auto", "batch", "schedule"]

# Right-closed amount tiers: upper edge (None = open) and label.
AMOUNT_TIERS = [
    (200, "0-200"),
    (500, "200-500"),
    (1000, "500-1k"),
    (2000, "1k-2k"),
    (5000, "2k-5k"),
    (None, "5k+"),
]
COARSE_AMOUNT_TIERS = [
    (200, "0-200"),
    (500, "200-500"),
    (1000, "500-1k"),
    (2000, "1k-2k"),
    (None, "2k+"),
]

# Left-closed six-hour UTC buckets: first hour of the next bucket and label.
HOUR_BUCKETS = [(6, "00-06 UTC"), (12, "06-12 UTC"), (18, "12-18 UTC"), (24, "18-24 UTC")]

TERMINAL_STATUSES = ["complete", "failed"]


def is_approved(status: Column) -> Column:
    """1 for a 'complete' attempt, else 0; never null."""
    return status.eqNullSafe(F.lit("complete")).cast("int")


def is_terminal(status: Column) -> Column:
    """True for 'complete' or 'failed'; never null."""
    return F.coalesce(status.isin(*TERMINAL_STATUSES), F.lit(False))


def is_cron_gateway(gateway: Column) -> Column:
    """The gateway name looks like batch collection; null gives false."""
    hit = None
    for sub in BATCH_GATEWAY_SUBSTRINGS:
        test = gateway.contains(sub)
        hit = test if hit is None else hit | test
    return F.coalesce(hit, F.lit(False))


def is_cron_gateway_or_hour(gateway: Column, hour_utc: Column) -> Column:
    """Batch-looking gateway, or a UTC hour from 6 to 12 inclusive."""
    morning = F.coalesce(hour_utc.between(6, 12), F.lit(False))
    return is_cron_gateway(gateway) | morning


def _tier(amount: Column, tiers: list[tuple[int | None, str]]) -> Column:
    expr = None
    lower_ok = amount > 0
    for edge, label in tiers:
        cond = lower_ok if edge is None else lower_ok & (amount <= edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def amount_tier(amount: Column) -> Column:
    """Fine right-closed tier; zero, negative and null amounts give null."""
    return _tier(amount, AMOUNT_TIERS)


def coarse_tier(amount: Column) -> Column:
    """Coarse right-closed tier ending at '2k+'."""
    return _tier(amount, COARSE_AMOUNT_TIERS)


def hour_bucket(hour_utc: Column) -> Column:
    expr = None
    for end, label in HOUR_BUCKETS:
        cond = hour_utc < end
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def transaction_is_cron(given: Column, gateway: Column) -> Column:
    """Router cron flag: the given flag, or 'cron' anywhere in the gateway."""
    by_gateway = F.coalesce(F.lower(gateway).contains("cron"), F.lit(False))
    return F.coalesce(given, F.lit(False)) | by_gateway


__all__ = [
    "BATCH_GATEWAY_SUBSTRINGS",
    "AMOUNT_TIERS",
    "COARSE_AMOUNT_TIERS",
    "HOUR_BUCKETS",
    "TERMINAL_STATUSES",
    "amount_tier",
    "coarse_tier",
    "hour_bucket",
    "is_approved",
    "is_cron_gateway",
    "is_cron_gateway_or_hour",
    "is_terminal",
    "transaction_is_cron",
]
