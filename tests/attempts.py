"""Small attempt logs for tests, written as (event id, installment, time, status) and what matters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators.prepare import card_events, clean_events, terminal_attempts
from cardpulse.operators.routing import Policy
from cardpulse.sources import PAYMENT_EVENTS_SCHEMA, schema_ddl

NAMES = [name for name, _ in PAYMENT_EVENTS_SCHEMA]
DEFAULTS = {"payment_processor": "psp-a", "payment_method": "card", "installment_amount": "100", "collection_gateway": "checkout"}


def raw_events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of the raw log; times are March days as 'dd HH:mm', or null."""
    full = []
    for event, installment, time, status, *more in rows:
        stamp = time and f"2026-03-{time}:00 UTC"
        known = DEFAULTS | {"event_id": event, "installment_id": installment, "event_timestamp": stamp, "payment_status": status}
        known |= more[0] if more else {}
        full.append([known.get(name) for name in NAMES])
    text = [(name, "string" if kind.startswith("decimal") else kind) for name, kind in PAYMENT_EVENTS_SCHEMA]
    frame = spark.createDataFrame(full, schema_ddl(text))
    return frame.withColumn("installment_amount", F.col("installment_amount").cast("decimal(18,2)"))


def attempts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Terminal card attempts of such a log."""
    return terminal_attempts(card_events(clean_events(raw_events(spark, rows))))


def policy(spark: SparkSession, psps: list[tuple], matrix: list[tuple] = ()) -> Policy:
    """Processors as (name, fee, prior rate, traffic share), cells as (issuer, psp, rate, low approval)."""
    terms = [(p, float(fee), float(rate), k, k, float(share)) for k, (p, fee, rate, share) in enumerate(psps)]
    return Policy.from_tables(
        spark.createDataFrame(terms, "psp string, fee double, prior_rate double, tie_order int, cron_order int, traffic_share double"),
        spark.createDataFrame(list(matrix), "issuer string, psp string, rate double, low_approval boolean"),
    )


def bins(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The prepared BIN dimension from (BIN, issuer) pairs."""
    full = [(b, issuer, "debit", None, None) for b, issuer in rows]
    return spark.createDataFrame(full, "card_bin string, issuer string, card_funding_type string, card_type string, card_brand string")
