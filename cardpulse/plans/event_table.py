"""One current table of the attempt log, built from exports that overlap.

Each merge adds the attempts that the table lacks. It writes the event dates that
gain attempts anew, under a version of their own, and leaves the others alone. A
log says which version of each date counts, and gets its entry only when the new
files are complete. So a merge that fails changes nothing that readers see, and
its files are never read.

Layout under the table's folder: ``events/version=<id>/event_date=<date>`` and
``merges/merge=<n>``. Versions that no longer count stay until somebody removes
them, since readers may still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators.prepare import CLEAN_EVENT_COLUMNS, clean_events
from cardpulse.plans.data import PaymentData
from cardpulse.sources import output_path, read_payment_events, stored_once

# How a partition without a date is named on storage.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
EVENT_SCHEMA = (
    "event_id bigint, installment_id bigint, event_time timestamp, hour_utc int, payment_status string, "
    "payment_processor string, payment_type string, payment_method string, collection_gateway string, "
    "error_message string, error_code string, installment_amount decimal(18,2), bin string, version string, event_date date"
)


def current_versions(spark: SparkSession, table: str) -> tuple[int, dict[dt.date | None, str]]:
    """The number of the last merge, and the version that counts for each date.

    The driver holds one entry per calendar date.
    """
    try:
        merges = spark.read.schema("event_date date, version string, merge int").parquet(f"{table}/merges")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = merges.groupBy("event_date").agg(F.max("merge").alias("merge"), F.max_by("version", "merge").alias("version")).collect()
    return max((r["merge"] for r in newest), default=0), {r["event_date"]: r["version"] for r in newest}


def _read_dates(spark: SparkSession, table: str, versions: dict[dt.date | None, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], EVENT_SCHEMA).drop("version")
    paths = [f"{table}/events/version={version}/event_date={date or NO_DATE}" for date, version in versions.items()]
    reader = spark.read.schema(EVENT_SCHEMA).option("basePath", f"{table}/events")
    return reader.parquet(*paths).select(*CLEAN_EVENT_COLUMNS, "event_date")


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """Every attempt of the merged exports once, with its ``event_date``."""
    return _read_dates(spark, table, current_versions(spark, table)[1])


def merge_export(spark: SparkSession, table: str, export: str, fmt: str = "parquet") -> DataFrame:
    """Add an export (Parquet, or CSV with a header row) to the event table and return the table.

    Rows with one event id are copies of one attempt. An attempt belongs to the
    date of its event time, whenever it arrives; those without a valid time are
    kept together. The result is the same for any order and division of exports.
    Of two merges that run at once one fails, and can be run again.
    """
    last, versions = current_versions(spark, table)
    attempts = clean_events(read_payment_events(spark, export, fmt))
    added = attempts.dropDuplicates(["event_id"])
    if versions:
        dates = {r["event_date"] for r in attempts.select("event_date").distinct().collect()}
        before = _read_dates(spark, table, {date: version for date, version in versions.items() if date in dates})
        # Both steps need the rows of an id together, so they share a shuffle.
        added = added.join(before.select("event_id"), "event_id", "left_anti")
    added = stored_once(added, "added-attempts")
    changed = {r["event_date"] for r in added.select("event_date").distinct().collect()}
    if changed:
        kept = _read_dates(spark, table, {date: version for date, version in versions.items() if date in changed})
        version = uuid.uuid4().hex
        rows = kept.unionByName(added).repartitionByRange("event_date", "event_id")
        rows.write.partitionBy("event_date").parquet(f"{table}/events/version={version}")
        entries = spark.createDataFrame([(date, version) for date in changed], "event_date date, version string")
        entries.coalesce(1).write.mode("error").parquet(f"{table}/merges/merge={last + 1}")
    return read_event_table(spark, table)


def merge_event_exports(spark: SparkSession, data_dir: str, table: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Merge the attempt log of a data folder into an event table.

    Without ``table`` a new one is started in the shared work folder.
    """
    table = table or output_path(spark, data_dir, f"event_table-{uuid.uuid4().hex}")
    return merge_export(spark, table, PaymentData(spark, data_dir, fmt).path("payment_events"), fmt)
