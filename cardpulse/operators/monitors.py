"""Windowed monitors over the attempt log.

Each monitor is a grouped aggregation on time windows (UTC hours or dates)
and a few keys, so it runs as a partial aggregation followed by one exchange
on the window and keys. Policy terms (priors, fees, processor list) enter as
literal maps built from the size-checked processor table, so no monitor
joins the event table to anything but the broadcast BIN dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions import clean_text, hard_decline_classes, is_hard_decline, normalize_bin, ratio
from cardpulse.functions.timeparse import has_fraction, parse_utc_time, time_text
from cardpulse.operators.prepare import clean_events, is_small, lookup_join, with_cron_flags
from cardpulse.operators.routing import MATRIX_BROADCAST_ROW_LIMIT, Policy
from cardpulse.operators.sequences import after_hard_decline, nth_failure

# Alert thresholds, all strict inequalities.
RATE_DROP_ALERT_PTS = 10.0
CIRCUIT_BREAKER_PTS = 15.0
ISSUER_GAP_PTS = 10.0
CONCENTRATION_SHARE = 0.9
HARD_DECLINE_SURGE_SHARE = 0.30

AGENT_DASHBOARD_GATEWAY = "admin-dashboard-nextpayment"


def _policy_map(policy: Policy, attr: str) -> Column:
    pairs = []
    for p in policy.processors:
        pairs += [F.lit(p.psp), F.lit(float(getattr(p, attr)))]
    return F.create_map(*pairs)


def _timed(term: DataFrame) -> DataFrame:
    return term.where(F.col("event_time").isNotNull())


def _in_policy(term: DataFrame, policy: Policy) -> DataFrame:
    return _timed(term).where(F.col("payment_processor").isin(*policy.psps()))


def processor_rate_alerts(term: DataFrame, policy: Policy) -> DataFrame:
    """Hourly approval rate per processor against the processor's prior."""
    hourly = (
        _in_policy(term, policy)
        .groupBy(F.window("event_time", "1 hour").alias("w"), F.col("payment_processor").alias("psp"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum("is_approved").cast("bigint").alias("approvals"))
    )
    out = hourly.select(
        F.col("w.start").alias("window_start"),
        "psp",
        "attempts",
        "approvals",
        ratio(F.col("approvals"), F.col("attempts")).alias("rate"),
        F.element_at(_policy_map(policy, "prior_rate"), F.col("psp")).alias("baseline"),
    )
    out = out.withColumn("drop_pts", F.lit(100.0) * (F.col("baseline") - F.col("rate")))
    return out.withColumns(
        {
            "alert": F.col("drop_pts") > RATE_DROP_ALERT_PTS,
            "circuit_breaker": F.col("drop_pts") > CIRCUIT_BREAKER_PTS,
        }
    ).orderBy("window_start", "psp")


def matrix_cells(matrix: DataFrame) -> DataFrame:
    """Distinct (issuer, psp, rate) cells with normalized issuer names."""
    return (
        matrix.select(clean_text("issuer").alias("issuer"), "psp", F.col("rate").alias("matrix_rate"))
        .where(F.col("issuer").isNotNull())
        .distinct()
    )


def issuer_rate_anomalies(enriched_term: DataFrame, matrix: DataFrame) -> DataFrame:
    """Daily issuer-by-processor rate against the routing matrix."""
    daily = (
        _timed(enriched_term)
        .withColumn("issuer", clean_text("issuer"))
        .where(F.col("issuer").isNotNull() & F.col("payment_processor").isNotNull())
        .groupBy(F.col("event_date").alias("day"), "issuer", F.col("payment_processor").alias("psp"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum("is_approved").cast("bigint").alias("approvals"))
    )
    cells = matrix_cells(matrix)
    if is_small(cells, MATRIX_BROADCAST_ROW_LIMIT):
        cells = F.broadcast(cells)
    out = daily.join(cells, ["issuer", "psp"], "inner")
    out = out.withColumn("observed_rate", ratio(F.col("approvals"), F.col("attempts")))
    out = out.withColumn("diff_pts", F.lit(100.0) * (F.col("observed_rate") - F.col("matrix_rate")))
    out = out.withColumn("anomaly", F.abs(F.col("diff_pts")) > ISSUER_GAP_PTS)
    return out.select(
        "day", "issuer", "psp", "attempts", "approvals", "observed_rate", "matrix_rate", "diff_pts", "anomaly"
    ).orderBy("day", "issuer", "psp")


def hourly_processor_counts(term: DataFrame, policy: Policy) -> DataFrame:
    """Per UTC hour: one count per policy processor, zeros included."""
    psp = F.col("payment_processor")
    counts = [F.count_if(psp == p).alias(f"_n{i}") for i, p in enumerate(policy.psps())]
    return _in_policy(term, policy).groupBy(F.window("event_time", "1 hour").alias("w")).agg(*counts)


def volume_share_alerts(term: DataFrame, policy: Policy, guardrail: float = 0.10) -> DataFrame:
    """Hourly traffic share per processor with concentration flags."""
    hourly = hourly_processor_counts(term, policy)
    psps = policy.psps()
    total = sum((F.col(f"_n{i}") for i in range(len(psps))), F.lit(0))
    cells = F.array(
        *[F.struct(F.lit(p).alias("psp"), F.col(f"_n{i}").alias("attempts")) for i, p in enumerate(psps)]
    )
    out = hourly.select(F.col("w.start").alias("window_start"), total.alias("_total"), F.inline(cells))
    out = out.withColumn("share", ratio(F.col("attempts"), F.col("_total")))
    return out.select(
        "window_start",
        "psp",
        "attempts",
        "share",
        (F.col("share") > CONCENTRATION_SHARE).alias("over_90"),
        (F.col("attempts") == 0).alias("zero_traffic"),
        (F.col("share") < F.lit(float(guardrail))).alias("below_floor"),
    ).orderBy("window_start", "psp")


def hard_decline_surge(term: DataFrame) -> DataFrame:
    """Hourly share of terminal attempts whose own error is a hard decline."""
    hourly = (
        _timed(term)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(is_hard_decline(F.col("error_message"))).alias("hard_declines"),
        )
    )
    out = hourly.select(
        F.col("w.start").alias("window_start"),
        "attempts",
        "hard_declines",
        ratio(F.col("hard_declines"), F.col("attempts")).alias("share"),
    )
    return out.withColumn("alert", F.col("share") > HARD_DECLINE_SURGE_SHARE).orderBy("window_start")


def retry_waste(term: DataFrame) -> DataFrame:
    """Daily retries made right after a hard decline, and their approvals."""
    wasted = after_hard_decline(term)
    return (
        wasted.groupBy(F.col("event_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("wasted_retries"), F.sum("is_approved").cast("bigint").alias("approved"))
        .orderBy(F.col("day").asc_nulls_last())
    )


def retry_waste_cost(term: DataFrame, policy: Policy) -> DataFrame:
    """What retries after a hard decline cost in fees, against the money they still collected.

    Per UTC date of the retry and processor, null included in both. Every attempt
    costs its fee, approved or not; copies of an attempt count once. A negative
    ``net_saving`` tells that stopping these retries would have lost money.
    """
    wasted = after_hard_decline(term.dropDuplicates(["event_id"]))
    amount = F.coalesce(F.col("installment_amount"), F.lit(0))
    fee = F.coalesce(F.element_at(_policy_map(policy, "fee"), F.col("payment_processor")), F.lit(0.0))
    per = wasted.groupBy(F.col("event_date").alias("day"), "payment_processor").agg(
        F.count(F.lit(1)).alias("wasted_retries"),
        F.sum(amount.cast("double") * fee).alias("fees_spent"),
        F.sum(F.when(F.col("is_approved") == 1, amount).otherwise(0)).cast("decimal(38,2)").alias("collected"),
    )
    per = per.withColumn("net_saving", F.col("fees_spent") - F.col("collected").cast("double"))
    return per.orderBy(F.col("day").asc_nulls_last(), F.col("payment_processor").asc_nulls_last())


def cron_collection_trend(term: DataFrame) -> DataFrame:
    """Daily installment-level cron collection rate against the prior week."""
    rows = with_cron_flags(term).where(
        F.col("is_cron_gateway") & F.col("event_time").isNotNull() & F.col("installment_id").isNotNull()
    )
    per_installment = rows.groupBy("event_date", "installment_id").agg(F.max("is_approved").alias("_ok"))
    daily = per_installment.groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("installments"), F.count_if(F.col("_ok") == 1).alias("collected")
    )
    daily = daily.withColumn("daily_rate", ratio(F.col("collected"), F.col("installments")))
    # One row per calendar date: an unpartitioned window over a few hundred rows.
    prior_week = Window.orderBy(F.unix_date(F.col("day"))).rangeBetween(-7, -1)
    out = daily.withColumn("baseline_7d", F.avg("daily_rate").over(prior_week))
    out = out.withColumn("drop_pts", F.lit(100.0) * (F.col("baseline_7d") - F.col("daily_rate")))
    return out.select("day", "installments", "collected", "daily_rate", "baseline_7d", "drop_pts").orderBy("day")


def retry_depth_distribution(outcomes: DataFrame) -> DataFrame:
    """Installments reaching and ending at each attempt depth."""
    ending = outcomes.groupBy(F.col("attempts").cast("int").alias("depth")).agg(
        F.count(F.lit(1)).alias("ending_at"), F.count_if(F.col("any_approved") == 1).alias("collected_ending")
    )
    depths = ending.agg(F.max("depth").alias("_m")).select(F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("depth"))
    full = depths.join(ending, "depth", "left").select(
        "depth",
        F.coalesce(F.col("ending_at"), F.lit(0)).cast("bigint").alias("ending_at"),
        F.coalesce(F.col("collected_ending"), F.lit(0)).cast("bigint").alias("collected_ending"),
    )
    # One row per depth; an unpartitioned running sum from the deepest level.
    deeper = Window.orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = full.withColumn("reaching", F.sum("ending_at").over(deeper).cast("bigint"))
    return out.select("depth", "ending_at", "reaching", "collected_ending").orderBy("depth")


def unknown_issuer_rate(term: DataFrame, bins: DataFrame) -> DataFrame:
    """Daily share of attempts without a known issuer, by cause."""
    per_bin = (
        bins.where(F.col("card_bin").isNotNull())
        .groupBy("card_bin")
        .agg(F.bool_or(F.col("issuer").isNotNull()).alias("_has_issuer"))
    )
    joined = lookup_join(term, per_bin, "bin", "card_bin")
    daily = joined.groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("bin").isNull()).alias("missing_bin"),
        F.count_if(F.col("bin").isNotNull() & F.col("card_bin").isNull()).alias("unmatched_bin"),
        F.count_if(~F.coalesce(F.col("_has_issuer"), F.lit(False))).alias("no_issuer"),
    )
    return daily.withColumn("no_issuer_share", ratio(F.col("no_issuer"), F.col("attempts"))).orderBy(
        F.col("day").asc_nulls_last()
    )


def static_control_arm(event_id: Column, holdout_mod: int = 10) -> Column:
    """A fixed 1-in-``holdout_mod`` control arm keyed on the attempt id."""
    return F.when(F.pmod(event_id, F.lit(holdout_mod)) == 0, F.lit("control")).otherwise(F.lit("routed"))


def net_revenue(policy: Policy) -> Column:
    """What an attempt brings after fees: 0 if not approved, or its amount or fee is unknown."""
    fee = F.element_at(_policy_map(policy, "fee"), F.col("payment_processor"))
    return F.when(
        (F.col("is_approved") == 1) & F.col("installment_amount").isNotNull() & fee.isNotNull(),
        F.col("installment_amount").cast("double") * (F.lit(1.0) - fee),
    ).otherwise(F.lit(0.0))


def margin_rows(term: DataFrame, policy: Policy, arm: Column) -> DataFrame:
    """Timed terminal attempts with their arm and net revenue after fees."""
    return _timed(term).select("event_time", arm.alias("arm"), net_revenue(policy).alias("net"))


def margin_by_window(rows: DataFrame) -> DataFrame:
    """Per sliding 4-hour window: attempts and net per arm, delta per attempt."""
    routed = F.col("arm") == "routed"
    control = F.col("arm") == "control"
    agg = rows.groupBy(F.window("event_time", "4 hours", "1 hour").alias("w")).agg(
        F.count_if(routed).alias("routed_attempts"),
        F.count_if(control).alias("control_attempts"),
        F.coalesce(F.sum(F.when(routed, F.col("net"))), F.lit(0.0)).alias("routed_net"),
        F.coalesce(F.sum(F.when(control, F.col("net"))), F.lit(0.0)).alias("control_net"),
    )
    delta = ratio(F.col("routed_net"), F.nullif(F.col("routed_attempts"), F.lit(0))) - ratio(
        F.col("control_net"), F.nullif(F.col("control_attempts"), F.lit(0))
    )
    out = agg.select(
        F.col("w.start").alias("window_start"),
        "routed_attempts",
        "control_attempts",
        "routed_net",
        "control_net",
        delta.alias("delta"),
    )
    return out.withColumn("alert", F.col("delta") < 0)


def delta_margin(term: DataFrame, policy: Policy, arm: Column | None = None) -> DataFrame:
    arm_col = static_control_arm(F.col("event_id")) if arm is None else arm
    return margin_by_window(margin_rows(term, policy, arm_col)).orderBy("window_start")


def channel_switch_candidates(term: DataFrame, failures: int = 2, gateway: str = AGENT_DASHBOARD_GATEWAY) -> DataFrame:
    return nth_failure(term, gateway, failures)


def bin_table_defects(raw_bins: DataFrame) -> DataFrame:
    """BINs whose rows name several issuers, and rows with an uncleaned funding type."""
    name, funding = clean_text("card_bank_normalized"), F.col("card_funding_type")
    per_bin = raw_bins.groupBy(normalize_bin("card_bin").alias("card_bin")).agg(F.min(name).alias("_a"), F.max(name).alias("_b"))
    conflicts = per_bin.where(F.col("card_bin").isNotNull()).agg(F.count_if(F.col("_a") != F.col("_b")).alias("n"))
    uncleaned = raw_bins.agg(F.count_if(funding != clean_text("card_funding_type")).alias("n"))
    check = F.lit("card_bins").alias("check")
    return conflicts.select(check, F.lit("conflicting_issuer").alias("subject"), "n").union(
        uncleaned.select(check, F.lit("funding_not_normalized").alias("subject"), "n")
    )


def data_quality_profile(raw: DataFrame, raw_bins: DataFrame) -> DataFrame:
    """Known defects of the raw attempt log and the BIN table as (check, subject, n) rows."""
    clean = clean_events(raw)
    text = time_text(F.col("event_timestamp"))
    parsed = parse_utc_time(F.col("event_timestamp"))
    wide = raw.select(
        F.count_if(clean_text("payment_type").isNull()).alias("blank"),
        F.count_if(
            clean_text("payment_type").isNotNull() & (F.col("payment_type") != clean_text("payment_type"))
        ).alias("not_normalized"),
        F.count_if(parsed.isNotNull() & ~has_fraction(text)).alias("seconds"),
        F.count_if(parsed.isNotNull() & has_fraction(text)).alias("fractional"),
        F.count_if(F.col("event_timestamp").isNotNull() & parsed.isNull()).alias("unparseable"),
        F.count_if(F.col("event_timestamp").isNull()).alias("null"),
    )
    stacked = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"), F.col(subject).alias("n"))
                    for check, subject in [
                        ("payment_type", "blank"),
                        ("payment_type", "not_normalized"),
                        ("time_precision", "seconds"),
                        ("time_precision", "fractional"),
                        ("time_precision", "unparseable"),
                        ("time_precision", "null"),
                    ]
                ]
            )
        )
    )
    spellings = (
        raw.select(F.col("error_message").alias("raw"), F.explode(hard_decline_classes(clean_text("error_message"))).alias("subject"))
        .distinct()
        .groupBy("subject")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("error_spellings").alias("check"), "subject", "n")
    )
    card = clean.where(F.col("payment_method") == "card")
    missing = (
        card.groupBy(F.coalesce(F.col("payment_processor"), F.lit("null")).alias("subject"))
        .agg(F.count_if(F.col("bin").isNull()).alias("n"))
        .select(F.lit("missing_bin").alias("check"), "subject", "n")
    )
    term = with_cron_flags(card.where(F.col("payment_status").isin("complete", "failed")))
    approved = (F.col("payment_status") == "complete").cast("int")
    cells = term.groupBy("payment_processor", "is_cron_gateway").agg(
        F.count(F.lit(1)).alias("n"), F.sum(approved).alias("_ok")
    )
    perfect = cells.where(F.col("_ok") == F.col("n")).select(
        F.lit("perfect_cell").alias("check"),
        F.concat(
            F.coalesce(F.col("payment_processor"), F.lit("null")),
            F.lit("|"),
            F.when(F.col("is_cron_gateway"), F.lit("true")).otherwise(F.lit("false")),
        ).alias("subject"),
        "n",
    )
    out = stacked.unionByName(spellings).unionByName(missing).unionByName(perfect).unionByName(bin_table_defects(raw_bins))
    return out.where(F.col("n") > 0).select("check", "subject", F.col("n").cast("bigint").alias("n")).orderBy("check", "subject")


def _distinct_joined(c: Column) -> Column:
    """Sorted distinct non-null values joined by '|'; null when there are none."""
    return F.nullif(F.array_join(F.array_sort(F.collect_set(c)), "|"), F.lit(""))


def bin_conflicts(bins: DataFrame, card: DataFrame) -> DataFrame:
    """BINs the BIN table lists more than once, and what that does to the join.

    ``bins`` is the prepared dimension (normalized key). Per repeated BIN:
    how many listings it has, its distinct trimmed lower-case issuers and
    funding types, the card attempts carrying it and the extra rows the
    left join adds for them (attempts times listings minus one). Attempts
    are counted per BIN with a grouped aggregate, combined map-side, so a BIN
    holding a large share of the traffic costs no more than any other; the
    repeated BINs are a subset of the fixed dimension.
    """
    repeated = (
        bins.where(F.col("card_bin").isNotNull())
        .groupBy("card_bin")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            _distinct_joined(clean_text("issuer")).alias("issuers"),
            _distinct_joined(clean_text("card_funding_type")).alias("funding_types"),
        )
        .where(F.col("listings") > 1)
    )
    attempts = (
        card.where(F.col("bin").isNotNull())
        .groupBy(F.col("bin").alias("card_bin"))
        .agg(F.count(F.lit(1)).alias("card_attempts"))
    )
    out = repeated.join(attempts, "card_bin", "left").withColumn(
        "card_attempts", F.coalesce(F.col("card_attempts"), F.lit(0))
    )
    out = out.withColumn("extra_join_rows", F.col("card_attempts") * (F.col("listings") - 1))
    return out.select(
        "card_bin", "listings", "issuers", "funding_types", "card_attempts", "extra_join_rows"
    ).orderBy(F.col("extra_join_rows").desc(), "card_bin")

