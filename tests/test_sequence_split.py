"""Installments sequenced across tasks give the same values as one window.

A low size threshold sends most installments through the split path; the
values must equal those of the single-window path row for row.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import sequences as S
from cardpulse.plans.data import PaymentData
from tests.conftest import assert_same_rows, data_dir

COLUMNS = ["event_id", "installment_id", *S.SEQUENCE_COLUMNS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_path_equals_single_window(spark, folder):
    term = PaymentData(spark, data_dir(folder)).term
    single = S.sequenced(term, hot_rows=10**12).select(*COLUMNS).collect()
    split = S.sequenced(term, hot_rows=2).select(*COLUMNS).collect()
    assert_same_rows([tuple(r) for r in split], [tuple(r) for r in single])
    assert any(r.attempt_n and r.attempt_n > 2 for r in split)


@pytest.mark.parametrize(
    "columns", [["attempt_n"], ["prev_psp"], ["next_status", "true_next_status"], ["attempt_n", "prev_psp"]], ids="-".join
)
def test_large_installment_with_only_the_columns_a_query_needs(spark, columns):
    # Made-up attempts: one installment with 60,000 attempts of varied content.
    term = spark.range(60_000, numPartitions=7).select(
        F.col("id").alias("event_id"),
        F.lit(7).cast("bigint").alias("installment_id"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(50_000)) + 1_772_323_200).alias("event_time"),
        F.when(F.col("id") % 3 == 0, "complete").otherwise("failed").alias("payment_status"),
        F.concat(F.lit("psp-"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)).cast("string")).alias("payment_processor"),
        F.repeat(F.lit("timeout "), (F.col("id") % 9).cast("int")).alias("error_message"),
        (F.col("id") % 3 == 0).cast("int").alias("is_approved"),
    )
    wanted = ["event_id", *columns]
    single = S.sequenced(term, hot_rows=10**12).select(*wanted)
    split = S.sequenced(term, hot_rows=1000).select(*wanted)
    assert split.exceptAll(single).isEmpty() and single.exceptAll(split).isEmpty()


def test_next_failure_of_a_worked_log(spark):
    # Made-up attempts: failed, collected, failed, failed.
    rows = [(1, "failed", 0), (2, "complete", 1), (3, "failed", 0), (4, "failed", 0)]
    term = spark.createDataFrame(rows, "event_id bigint, payment_status string, is_approved int").select(
        "*",
        F.lit(1).cast("bigint").alias("installment_id"),
        F.timestamp_seconds("event_id").alias("event_time"),
        F.lit("psp-o").alias("payment_processor"),
        F.lit("timeout").alias("error_message"),
    )
    found = {r.event_id: (r.next_status, r.true_next_status) for r in S.sequenced(term).collect()}
    assert found == {1: (0, 1), 2: (0, 0), 3: (0, 0), 4: (None, None)}


def test_one_installment_holding_most_rows(spark):
    # Made-up attempts: one installment with 5,000 attempts and a few others.
    rows = [(i, 7, f"2026-03-01 {i % 24:02d}:{i % 60:02d}:00", "failed" if i % 3 else "complete") for i in range(5000)]
    rows += [(10_000 + i, 100 + i % 5, "2026-03-02 01:00:00", "failed") for i in range(40)]
    df = spark.createDataFrame(rows, "event_id bigint, installment_id bigint, ts string, payment_status string")
    term = df.select(
        "event_id",
        "installment_id",
        F.to_timestamp("ts").alias("event_time"),
        "payment_status",
        F.lit("psp-o").alias("payment_processor"),
        F.when(F.col("payment_status") == "failed", F.lit("timeout")).alias("error_message"),
        (F.col("payment_status") == "complete").cast("int").alias("is_approved"),
    ).repartition(8)
    single = S.sequenced(term, hot_rows=10**12).select(*COLUMNS).collect()
    split = S.sequenced(term, hot_rows=1000).select(*COLUMNS).collect()
    assert_same_rows([tuple(r) for r in split], [tuple(r) for r in single])
