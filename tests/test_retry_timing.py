"""Retry intervals and time to collect on a small log with worked answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardpulse.operators import sequences as S

# Made-up terminal attempts: (event_id, installment_id, time, status, gateway).
ROWS = [
    # Installment 1: fails, retried 30 minutes later, then 2 hours after that (approved).
    (1, 1, "2026-03-01 08:00:00", "failed", "cron"),
    (2, 1, "2026-03-01 08:30:00", "failed", "cron"),
    (3, 1, "2026-03-01 10:30:00", "complete", "checkout"),
    # Installment 2: approved on the first attempt; the attempt appears twice (a copy).
    (4, 2, "2026-03-02 09:00:00", "complete", "checkout"),
    (4, 2, "2026-03-02 09:00:00", "complete", "checkout"),
    # Installment 3: the retry has no time, so its interval is unknown; approved.
    (5, 3, "2026-03-03 07:00:00", "failed", "cron"),
    (6, 3, None, "complete", "nextpayment"),
    # Installment 4: never collected; retry exactly 72 hours later (left-closed: '3d+').
    (7, 4, "2026-03-04 00:00:00", "failed", "cron"),
    (8, 4, "2026-03-07 00:00:00", "failed", "cron"),
    # No installment: no sequence, not counted.
    (9, None, "2026-03-05 00:00:00", "complete", "checkout"),
]


def _term(spark):
    df = spark.createDataFrame(
        ROWS, "event_id bigint, installment_id bigint, ts string, payment_status string, collection_gateway string"
    )
    return df.select(
        "event_id",
        "installment_id",
        F.to_timestamp("ts").alias("event_time"),
        "payment_status",
        F.lit("psp-o").alias("payment_processor"),
        "collection_gateway",
        F.lit(None).cast("string").alias("error_message"),
        (F.col("payment_status") == "complete").cast("int").alias("is_approved"),
    )


def test_retry_interval_buckets(spark):
    got = {r.interval_bucket: (r.attempts, r.approvals) for r in S.retry_interval_approval(S.sequenced(_term(spark))).collect()}
    # The copy of event 4 is its installment's second attempt, 0 hours after the first.
    assert got == {"0-1h": (2, 1), "1-6h": (1, 1), "3d+": (1, 0), None: (1, 1)}


def test_time_to_collect(spark):
    got = {(r.gateway, r.time_bucket): (r.installments, r.share) for r in S.installment_time_to_collect(_term(spark)).collect()}
    assert got == {
        ("checkout", "1-6h"): (1, 0.5),
        ("checkout", "0-1h"): (1, 0.5),
        ("nextpayment", None): (1, 1.0),
    }
