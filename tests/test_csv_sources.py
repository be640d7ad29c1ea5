"""CSV exports load to the same cleaned rows as the Parquet tables."""

from __future__ import annotations

import tempfile

from cardpulse.operators.prepare import clean_events, prepare_bins
from cardpulse.plans.data import PaymentData
from tests.conftest import assert_same_rows, data_dir


def test_csv_round_trip_gives_the_same_cleaned_rows(spark):
    source = PaymentData(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table, df in (("payment_events", source.raw_events), ("card_bins", source.raw_bins)):
        (
            df.write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{table}.csv")
        )
    csv = PaymentData(spark, folder, fmt="csv")
    # Blank text and a missing value are one and the same after cleaning.
    assert_same_rows(
        [tuple(r) for r in clean_events(csv.raw_events).collect()],
        [tuple(r) for r in clean_events(source.raw_events).collect()],
    )
    assert_same_rows(
        [tuple(r) for r in prepare_bins(csv.raw_bins).collect()],
        [tuple(r) for r in prepare_bins(source.raw_bins).collect()],
    )
