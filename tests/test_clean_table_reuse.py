"""The cleaned event table is reused only while the raw log is unchanged."""

from __future__ import annotations

import os
import shutil
import tempfile

from cardpulse.plans import jobs
from tests.conftest import data_dir

TABLES = ["payment_events", "card_bins", "loans", "processor_policy", "issuer_matrix"]


def _private_copy() -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_reuse_until_the_raw_log_changes(spark, monkeypatch):
    folder = _private_copy()
    calls = []
    ingest = jobs.ingest_payment_events

    def counting_ingest(session, path, fmt):
        calls.append(path)
        return ingest(session, path, fmt)

    monkeypatch.setattr(jobs, "ingest_payment_events", counting_ingest)

    first = jobs.cleaned_events(spark, folder).count()
    assert len(calls) == 1
    again = jobs.cleaned_events(spark, folder).count()
    assert len(calls) == 1 and again == first

    # Replace the raw log with one that lacks its last 100 rows.
    raw = spark.read.parquet(os.path.join(folder, "payment_events.parquet"))
    smaller = os.path.join(folder, "smaller.parquet")
    raw.limit(raw.count() - 100).toPandas().to_parquet(smaller)
    os.replace(smaller, os.path.join(folder, "payment_events.parquet"))

    after = jobs.cleaned_events(spark, folder).count()
    assert len(calls) == 2
    assert after == first - 100


def test_an_interrupted_ingest_is_not_reused(spark, monkeypatch):
    folder = _private_copy()
    jobs.cleaned_events(spark, folder).count()
    marker = jobs.output_path(spark, folder, jobs.CLEAN_SOURCE_MARKER)
    # What an ingest leaves behind when it stops before finishing its write.
    jobs.write_marker(spark, marker, jobs.CLEANING_RULES_VERSION, None)
    calls = []
    ingest = jobs.ingest_payment_events
    monkeypatch.setattr(jobs, "ingest_payment_events", lambda s, p, fmt: calls.append(p) or ingest(s, p, fmt))
    jobs.cleaned_events(spark, folder).count()
    assert len(calls) == 1
