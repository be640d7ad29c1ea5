"""The operator's daily review: headline figures of each day and the alerts behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions import is_hard_decline, ratio
from cardpulse.operators import monitors as M
from cardpulse.operators.prepare import enrich_with_bins, terminal_attempts
from cardpulse.operators.routing import Policy
from cardpulse.plans.jobs import cleaned_card_rows
from cardpulse.sources import output_path, stored_once, write_and_reload

MAIN_PROCESSOR = "psp-c"
# Kinds of alerts, and the dashboard column that counts each.
ALERT_COUNTS = {
    "rate_drop": "rate_alerts",
    "issuer_anomaly": "issuer_alerts",
    "over_90": "concentration_alerts",
    "hard_decline_surge": "surge_alerts",
}

# What the figures and monitors read of an attempt.
ATTEMPT_COLUMNS = [
    "event_id", "installment_id", "event_time", "event_date", "hour_utc", "payment_status", "payment_processor",
    "collection_gateway", "error_message", "bin", "is_approved",
]


def fired_alerts(term: DataFrame, enriched_term: DataFrame, matrix: DataFrame, policy: Policy) -> DataFrame:
    """Every alert of the four monitors: day, window_start, kind, subject, value.

    ``window_start`` is null for alerts on whole days. ``value`` is what crossed
    the limit: points for rates, a share of attempts for the others.
    """

    def alerts(rows: DataFrame, fired: str, kind: str, subject: Column, value: str) -> DataFrame:
        daily = "day" in rows.columns
        start = F.lit(None).cast("timestamp") if daily else F.col("window_start")
        day = F.col("day") if daily else F.to_date(F.col("window_start"))
        return rows.where(fired).select(
            day.alias("day"), start.alias("window_start"), F.lit(kind).alias("kind"), subject.alias("subject"), F.col(value).alias("value")
        )

    cell = F.concat_ws("|", "issuer", "psp")
    parts = [
        alerts(M.processor_rate_alerts(term, policy), "alert", "rate_drop", F.col("psp"), "drop_pts"),
        alerts(M.issuer_rate_anomalies(enriched_term, matrix), "anomaly", "issuer_anomaly", cell, "diff_pts"),
        alerts(M.volume_share_alerts(term, policy), "over_90", "over_90", F.col("psp"), "share"),
        alerts(M.hard_decline_surge(term), "alert", "hard_decline_surge", F.lit("all"), "share"),
    ]
    return reduce(DataFrame.unionByName, parts)


def daily_figures(term: DataFrame) -> DataFrame:
    """Per UTC date: attempts, installments, those collected that day, hard declines, main processor's share."""
    timed = term.where(F.col("event_time").isNotNull())
    # One row per date and installment first, so that a busy day is counted by many tasks.
    per = timed.groupBy("event_date", "installment_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("is_approved").alias("ok"),
        F.count_if(is_hard_decline(F.col("error_message"))).alias("hard"),
        F.count_if(F.col("payment_processor") == MAIN_PROCESSOR).alias("main"),
    )
    known = F.col("installment_id").isNotNull()
    daily = per.groupBy(F.col("event_date").alias("day")).agg(
        F.sum("n").alias("attempts"),
        F.count_if(known).alias("installments"),
        F.count_if(known & (F.col("ok") == 1)).alias("collected"),
        F.sum("hard").alias("hard_declines"),
        F.sum("main").alias("_main"),
    )
    return daily.withColumns(
        {
            "installment_rate": ratio(F.col("collected"), F.col("installments")),
            "psp_c_share": ratio(F.col("_main"), F.col("attempts")),
        }
    )


def dashboard(term: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per day with attempts; ``alerts`` are those of ``fired_alerts``."""
    counts = alerts.groupBy("day").agg(*[F.count_if(F.col("kind") == kind).alias(name) for kind, name in ALERT_COUNTS.items()])
    out = daily_figures(term).join(M.retry_waste(term).select("day", "wasted_retries"), "day", "left")
    out = out.join(M.cron_collection_trend(term).select("day", F.col("drop_pts").alias("cron_drop_pts")), "day", "left")
    out = out.join(counts, "day", "left").fillna(0, ["wasted_retries", *ALERT_COUNTS.values()])
    return out.select(
        "day", "attempts", "installments", "collected", "installment_rate", "hard_declines", "psp_c_share",
        "wasted_retries", "cron_drop_pts", *ALERT_COUNTS.values(),
    )


def daily_operator_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert table and the dashboard table; return the dashboard.

    All monitors read one stored table of terminal attempts, so the log is
    cleaned once at most. It has only the columns that they need.
    """
    d, card = cleaned_card_rows(spark, data_dir)
    term = stored_once(terminal_attempts(card).select(*ATTEMPT_COLUMNS), "terminal-attempts")
    found = fired_alerts(term, enrich_with_bins(term, d.bins), d.issuer_matrix, d.policy())
    alerts = write_and_reload(spark, found, output_path(spark, data_dir, "operator_alerts"))
    table = write_and_reload(spark, dashboard(term, alerts), output_path(spark, data_dir, "operator_dashboard"))
    return table.orderBy("day")
