"""Cleaning, scoping and enrichment of the attempt log.

The plan for every analysis starts here: scan -> clean (projection only) ->
card filter -> terminal filter -> broadcast BIN join. None of these steps
shuffles the event table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import (
    amount_tier,
    clean_text,
    coarse_tier,
    hour_bucket,
    is_approved,
    is_cron_gateway,
    is_cron_gateway_or_hour,
    is_terminal,
    normalize_bin,
    parse_utc_time,
    strip_text,
    time_text,
    utc_date,
    utc_hour,
)
from cardpulse.functions.timeparse import parse_time_text

# The free-text columns of the attempt log that cleaning normalizes.
TEXT_COLUMNS = [
    "payment_status",
    "payment_processor",
    "payment_type",
    "payment_method",
    "collection_gateway",
    "error_message",
    "error_code",
]

# Columns of the cleaned event table, in order.
CLEAN_EVENT_COLUMNS = [
    "event_id",
    "installment_id",
    "event_time",
    "hour_utc",
    "payment_status",
    "payment_processor",
    "payment_type",
    "payment_method",
    "collection_gateway",
    "error_message",
    "error_code",
    "installment_amount",
    "bin",
]

# Largest BIN dimension that is broadcast; above it the join is salted.
BIN_BROADCAST_ROW_LIMIT = 2_000_000
# Number of salt values spreading one hot BIN over that many tasks.
BIN_JOIN_SALTS = 64


def clean_strings(events: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip, lower-case and null blanks in the text columns that exist."""
    targets = [c for c in (TEXT_COLUMNS if cols is None else cols) if c in events.columns]
    return events.withColumns({c: clean_text(c) for c in targets})


def parse_event_time(events: DataFrame, source: str = "event_timestamp") -> DataFrame:
    """Add ``event_time`` (UTC), ``hour_utc`` and ``event_date``.

    The stripped text and the parsed time are separate projections, so each
    is computed once per row and then reused by hour and date.
    """
    staged = events.withColumn("_time_text", time_text(F.col(source)))
    staged = staged.withColumn("event_time", parse_time_text(F.col("_time_text")))
    text, parsed = F.col("_time_text"), F.col("event_time")
    return staged.withColumns(
        {"hour_utc": utc_hour(text, parsed), "event_date": utc_date(text, parsed)}
    ).drop("_time_text")


def clean_events(raw: DataFrame) -> DataFrame:
    """The cleaned event table plus its partition column ``event_date``."""
    timed = parse_event_time(clean_strings(raw))
    return timed.withColumn("bin", normalize_bin("bin")).select(*CLEAN_EVENT_COLUMNS, "event_date")


def unparseable_time_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose timestamp text is present but not an accepted time."""
    return raw.where(F.col("event_timestamp").isNotNull() & parse_utc_time(F.col("event_timestamp")).isNull())


def card_events(clean: DataFrame) -> DataFrame:
    """Card attempts with their outcome flags."""
    return flag_outcomes(clean.where(F.col("payment_method") == "card"))


def flag_outcomes(card: DataFrame) -> DataFrame:
    status = F.col("payment_status")
    return card.withColumns({"is_approved": is_approved(status), "is_terminal": is_terminal(status)})


def terminal_attempts(card: DataFrame) -> DataFrame:
    """Completed and failed card attempts."""
    return card.where(F.col("is_terminal"))


def with_cron_flags(card: DataFrame) -> DataFrame:
    gw = F.col("collection_gateway")
    return card.withColumns(
        {
            "is_cron_broad": is_cron_gateway_or_hour(gw, F.col("hour_utc")),
            "is_cron_gateway": is_cron_gateway(gw),
        }
    )


def with_tiers(card: DataFrame) -> DataFrame:
    amount = F.col("installment_amount")
    return card.withColumns(
        {
            "amount_tier": amount_tier(amount),
            "coarse_tier": coarse_tier(amount),
            "hour_bucket": hour_bucket(F.col("hour_utc")),
        }
    )


def prepare_bins(bins: DataFrame) -> DataFrame:
    """BIN dimension: normalized key, issuer as given, funding, type, brand."""
    return bins.select(
        normalize_bin("card_bin").alias("card_bin"),
        F.col("card_bank_normalized").alias("issuer"),
        "card_funding_type",
        "card_type",
        "card_brand",
    )


def is_small(df: DataFrame, row_limit: int) -> bool:
    """Size check before a broadcast: count rows, stopping past the limit."""
    return df.limit(row_limit + 1).count() <= row_limit


def _salted_left_join(left: DataFrame, right: DataFrame, lkey: str, rkey: str, salts: int) -> DataFrame:
    """Left equi-join that spreads every key over ``salts`` tasks.

    A hot key on the left lands in ``salts`` partitions instead of one; the
    right side is copied once per salt value, which is cheap for a dimension.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int"))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (salted_left[lkey] == salted_right[rkey]) & (salted_left["_salt"] == salted_right["_salt"])
    return salted_left.join(salted_right, cond, "left").drop(salted_left["_salt"]).drop(salted_right["_salt"])


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    lkey: str,
    rkey: str,
    row_limit: int = BIN_BROADCAST_ROW_LIMIT,
    salts: int = BIN_JOIN_SALTS,
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a dimension without shuffling the fact table.

    The dimension is broadcast after a checked row count. A dimension too
    large to broadcast is joined with salting, so a key holding a large share
    of the facts does not pile into a single task.
    """
    if is_small(right, row_limit):
        return left.join(F.broadcast(right), left[lkey] == right[rkey], how)
    if how != "left":
        return left.join(right, left[lkey] == right[rkey], how)
    return _salted_left_join(left, right, lkey, rkey, salts)


def enrich_with_bins(card: DataFrame, bins: DataFrame) -> DataFrame:
    """Left join card attempts to the prepared BIN dimension.

    Unmatched and missing BINs keep one row with null issuer fields; a BIN
    listed twice yields two rows, as in any left join.
    """
    joined = lookup_join(card, bins, "bin", "card_bin")
    return joined.drop("card_bin")


def normalized_issuer(c: Column | str) -> Column:
    """Issuer name trimmed and lower-cased, for matching the routing matrix."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.lower(strip_text(col)), F.lit(""))


def high_volume_issuer_attempts(enriched_term: DataFrame, min_attempts: int = 1000, issuer_col: str = "issuer") -> DataFrame:
    """Enriched terminal rows of issuers with at least ``min_attempts`` rows.

    The qualifying issuers are broadcast after a checked row count, so the
    attempts are not shuffled by issuer.
    """
    counts = (
        enriched_term.where(F.col(issuer_col).isNotNull())
        .groupBy(issuer_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_attempts)
        .select(F.col(issuer_col).alias("_issuer"))
    )
    return lookup_join(enriched_term, counts, issuer_col, "_issuer", how="left_semi")
