"""Jobs over tables stored as folders of part files, as CSV, and with large settings."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import routing as R
from cardpulse.plans import jobs, queries
from cardpulse.plans.data import PaymentData
from tests.conftest import assert_same_rows, data_dir

TABLES = ["payment_events", "card_bins", "loans", "transactions", "processor_policy", "issuer_matrix", "routing_scenarios"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest sample with each growing table as several part files."""
    out = str(tmp_path_factory.mktemp("parts"))
    for table in TABLES:
        source = f"{data_dir('sf0.001')}/{table}.parquet"
        if table in ("payment_events", "transactions"):
            spark.read.parquet(source).repartition(3).write.parquet(f"{out}/{table}.parquet")
        else:
            shutil.copy(source, out)
    return out


def test_csv_folder_gives_the_same_tables(spark, tmp_path):
    source = data_dir("odd")
    for table in ("payment_events", "card_bins", "loans"):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        df.coalesce(1).write.options(header=True, escape='"', **keep).csv(os.path.join(tmp_path, f"{table}.csv"))
    for job in (jobs.ingest_payment_events, jobs.ingest_loans):
        assert_same_rows(
            [tuple(r) for r in job(spark, str(tmp_path), fmt="csv").collect()], [tuple(r) for r in job(spark, source).collect()]
        )


def test_many_processors_and_scenarios(spark):
    # Made-up settings: 100 processors and 20,000 scenarios.
    d = PaymentData(spark, data_dir("sf0.001"))
    terms = spark.range(100).select(
        F.concat(F.lit("p"), "id").alias("psp"), (F.col("id") / 10_000 + 0.01).alias("fee"), F.lit(0.5).alias("prior_rate"),
        F.col("id").cast("int").alias("tie_order"), F.col("id").cast("int").alias("cron_order"), F.lit(None).cast("double").alias("traffic_share"),
    )
    policy = R.Policy.from_tables(terms, d.issuer_matrix)
    tx = d.transactions.limit(20)
    assert R.route_transactions(tx, policy).count() == 20
    scenarios = spark.range(20_000).select(
        F.col("id").cast("int").alias("scenario_id"), F.lit("grid").alias("scenario_kind"), F.lit(0.5).alias("knob"), F.lit(0.1).alias("guardrail"),
        F.lit(None).cast("string").alias("fee_psp"), F.lit(None).cast("double").alias("fee_delta"), F.lit(None).cast("string").alias("outage_psp"),
    )
    found = R.policy_sweep(tx, d.policy(), scenarios).groupBy("scenario_id").agg(F.sum("transactions").alias("n"))
    assert found.count() == 20_000 and found.where("n <> 20").isEmpty()
