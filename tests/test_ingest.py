"""Ingest writes every raw row to the cleaned table and the junk times to quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardpulse.plans import jobs
from tests.conftest import data_dir


def test_quarantine_holds_exactly_the_unparseable_times(spark):
    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/payment_events.parquet")
    clean = jobs.ingest_payment_events(spark, folder)
    quarantine = spark.read.parquet(jobs.output_path(spark, folder, jobs.QUARANTINE_TABLE))

    assert clean.count() == raw.count()
    assert quarantine.columns == raw.columns
    # Quarantined rows keep their raw text; each has a time text that did not parse.
    q_ids = {r.event_id for r in quarantine.select("event_id").collect()}
    unparsed = clean.where(F.col("event_time").isNull()).select("event_id").collect()
    raw_null = {r.event_id for r in raw.where(F.col("event_timestamp").isNull()).select("event_id").collect()}
    assert q_ids and q_ids == {r.event_id for r in unparsed} - raw_null
    assert quarantine.where(F.col("event_timestamp").isNull()).count() == 0
