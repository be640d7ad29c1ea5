"""Retry sequences: an installment's terminal attempts in time order.

Sequence order inside an installment is event time ascending with nulls
last, then event id. ``sequenced`` adds every per-attempt sequence value in
one pass: the attempt number, the previous attempt's processor and error,
the outcome of the next attempt and of the next failure.

An installment normally has a handful of attempts, so the window is
partitioned by the installment: one exchange and one sort serve all values.
Two kinds of group would not fit one task and are handled apart:

* Rows without an installment form no sequence. They skip the window
  altogether (their sequence values are null), so they never gather in
  one window partition, copies of one event included.
* An installment with more than ``hot_rows`` attempts (a replayed batch, a
  flood of copies) is sequenced across tasks: its rows are range-partitioned
  on (installment, time, event id), numbered inside each slice, and the
  slices are stitched with per-slice offsets and boundary values. The set of
  such installments is bounded by (rows / hot_rows), which is what makes it
  safe to broadcast.

Large installments are found from a sample of the installment column, so
finding them costs one pruned scan and no shuffle of the table. The split
path gives exact values for any installment, so the sample only decides
where an installment is computed, never what it gets; an installment the
sample misses is as exact on the single-window path. The candidates are
fixed on the driver before the plan is built, so a recomputed task cannot
move a row from one path to the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions import is_hard_decline, rounded_pct
from cardpulse.operators.prepare import enrich_with_bins
from cardpulse.sources.tables import stored_once

# Installments with more terminal attempts than this are split over tasks.
HOT_INSTALLMENT_ROWS = 5_000_000
# Sampled rows expected from an installment of exactly HOT_INSTALLMENT_ROWS
# rows; sets the sampling fraction (2,000 / 5,000,000 by default).
HOT_SAMPLE_HITS = 2_000
# Most candidate installments kept as a literal set; beyond it the exact
# per-installment counts are broadcast instead.
MAX_LISTED_HOT = 10_000

SEQUENCE_COLUMNS = ["attempt_n", "prev_psp", "prev_error", "prev_time", "true_next_status", "next_status"]

# Time since the installment's previous attempt, as left-closed buckets:
# (upper bound in hours, label); the last bucket is open-ended.
RETRY_INTERVAL_BUCKETS = [(1, "0-1h"), (6, "1-6h"), (24, "6-24h"), (72, "1-3d"), (None, "3d+")]


def _has_installment() -> Column:
    return F.col("installment_id").isNotNull()


def _order() -> list[Column]:
    return [F.col("event_time").asc_nulls_last(), F.col("event_id").asc()]


def order_key() -> Column:
    """Sequence order as one comparable value (nulls last, then event id)."""
    return F.struct(F.col("event_time").isNull(), F.col("event_time"), F.col("event_id"))


def _failed() -> Column:
    return F.col("payment_status") == "failed"


def sequence_window() -> Window:
    return Window.partitionBy(F.col("installment_id")).orderBy(*_order())


def _next_failure(place: str, *partition: str) -> Column:
    """``is_approved`` of the next failed row by ``place``, the number in the sequence.

    Rows are sorted backwards, so it is the last one seen so far: a running
    value, where "the first of all following rows" would scan the rest of the
    installment again for each row.
    """
    backwards = Window.partitionBy(*partition).orderBy(F.col(place).desc())
    failed = F.when(_failed(), F.col("is_approved"))
    return F.last(failed, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))


def _window_values(rows: DataFrame) -> DataFrame:
    w = sequence_window()
    return rows.withColumns(
        {
            "attempt_n": F.row_number().over(w).cast("int"),
            "prev_psp": F.lag("payment_processor").over(w),
            "prev_error": F.lag("error_message").over(w),
            "prev_time": F.lag("event_time").over(w),
            "true_next_status": F.lead("is_approved").over(w),
        }
    ).withColumn("next_status", _next_failure("attempt_n", "installment_id"))


def _no_sequence(rows: DataFrame) -> DataFrame:
    types = {"attempt_n": "int", "prev_psp": "string", "prev_error": "string", "prev_time": "timestamp",
             "true_next_status": "int", "next_status": "int"}
    return rows.withColumns({c: F.lit(None).cast(types[c]) for c in SEQUENCE_COLUMNS})


def _split_values(rows: DataFrame) -> DataFrame:
    """Sequence values of large installments, computed slice by slice.

    The sliced rows are stored before use: planned twice, the range shuffle
    would sample its boundaries twice, and offsets would not fit their slices.
    """
    ranged = rows.repartitionByRange(F.col("installment_id"), *_order()).withColumn("_slice", F.spark_partition_id())
    ranged = stored_once(ranged, "installment-slices")
    local = Window.partitionBy("installment_id", "_slice").orderBy(*_order())
    sliced = ranged.withColumns(
        {
            "_rn": F.row_number().over(local),
            "_lag_psp": F.lag("payment_processor").over(local),
            "_lag_err": F.lag("error_message").over(local),
            "_lag_time": F.lag("event_time").over(local),
            "_lead_ok": F.lead("is_approved").over(local),
        }
    ).withColumn("_next_failed", _next_failure("_rn", "installment_id", "_slice"))
    key = order_key()
    bounds = ranged.groupBy("installment_id", "_slice").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max_by("payment_processor", key).alias("_last_psp"),
        F.max_by("error_message", key).alias("_last_err"),
        F.max_by("event_time", key).alias("_last_time"),
        F.min_by("is_approved", key).alias("_first_ok"),
        F.min_by("is_approved", F.when(_failed(), key)).alias("_first_failed_ok"),
    )
    # One row per installment and slice: windows over this small table.
    bw = Window.partitionBy("installment_id").orderBy("_slice")
    bounds = bounds.select(
        F.col("installment_id").alias("_b_inst"),
        F.col("_slice").alias("_b_slice"),
        F.coalesce(F.sum("_cnt").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last_psp").over(bw).alias("_prev_last_psp"),
        F.lag("_last_err").over(bw).alias("_prev_last_err"),
        F.lag("_last_time").over(bw).alias("_prev_last_time"),
        F.lead("_first_ok").over(bw).alias("_next_first_ok"),
        F.first("_first_failed_ok", ignorenulls=True).over(bw.rowsBetween(1, Window.unboundedFollowing)).alias(
            "_next_slices_failed_ok"
        ),
    )
    # A slice is one installment inside one range partition, and a partition
    # boundary splits at most one installment, so there are at most
    # (large installments + partitions) rows here: bounded, hence broadcast.
    cond = (F.col("installment_id") == F.col("_b_inst")) & (F.col("_slice") == F.col("_b_slice"))
    joined = sliced.join(F.broadcast(bounds), cond, "left")
    first_in_slice = F.col("_rn") == 1
    after_first_slice = F.col("_offset") > 0
    out = joined.withColumns(
        {
            "attempt_n": (F.col("_offset") + F.col("_rn")).cast("int"),
            "prev_psp": F.when(first_in_slice, F.when(after_first_slice, F.col("_prev_last_psp"))).otherwise(
                F.col("_lag_psp")
            ),
            "prev_error": F.when(first_in_slice, F.when(after_first_slice, F.col("_prev_last_err"))).otherwise(
                F.col("_lag_err")
            ),
            "prev_time": F.when(first_in_slice, F.when(after_first_slice, F.col("_prev_last_time"))).otherwise(
                F.col("_lag_time")
            ),
            # is_approved is never null, so a null lead means the slice ended.
            "true_next_status": F.coalesce(F.col("_lead_ok"), F.col("_next_first_ok")),
            "next_status": F.coalesce(F.col("_next_failed"), F.col("_next_slices_failed_ok")),
        }
    )
    return out.select(*rows.columns, *SEQUENCE_COLUMNS)


def large_installment_candidates(keyed: DataFrame, hot_rows: int) -> list | None:
    """Installments that may hold more than ``hot_rows`` rows, as a list.

    Counts installment ids in a sample of ``HOT_SAMPLE_HITS / hot_rows`` of
    the rows (all rows when that is 1 or more) and keeps those sampled at
    least half as often as an installment of ``hot_rows`` rows would be.
    Returns None when there are more than ``MAX_LISTED_HOT`` candidates.
    """
    fraction = HOT_SAMPLE_HITS / hot_rows
    ids = keyed.select("installment_id")
    if fraction >= 1.0:
        threshold = hot_rows
    else:
        ids = ids.sample(fraction=fraction, seed=17)
        threshold = hot_rows * fraction / 2
    counts = ids.groupBy("installment_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.where(F.col("_n") > threshold).select("installment_id").limit(MAX_LISTED_HOT + 1).collect()
    if len(rows) > MAX_LISTED_HOT:
        return None
    return [r["installment_id"] for r in rows]


def sequenced(term: DataFrame, hot_rows: int = HOT_INSTALLMENT_ROWS) -> DataFrame:
    """Terminal attempts with their sequence values; null without installment."""
    keyed = term.where(_has_installment())
    unkeyed = _no_sequence(term.where(~_has_installment()))
    candidates = large_installment_candidates(keyed, hot_rows)
    if candidates == []:
        return _window_values(keyed).unionByName(unkeyed)
    if candidates is None:
        sizes = keyed.groupBy("installment_id").agg(F.count(F.lit(1)).alias("_n"))
        # Every id here accounts for more than hot_rows rows: at most rows / hot_rows ids.
        hot = F.broadcast(sizes.where(F.col("_n") > hot_rows).select("installment_id"))
        regular_rows = keyed.join(hot, "installment_id", "left_anti").select(*term.columns)
        large_rows = keyed.join(hot, "installment_id", "left_semi").select(*term.columns)
    else:
        listed = F.col("installment_id").isin(candidates)
        regular_rows, large_rows = keyed.where(~listed), keyed.where(listed)
    return _window_values(regular_rows).unionByName(_split_values(large_rows)).unionByName(unkeyed)


def number_attempts(term: DataFrame, hot_rows: int = HOT_INSTALLMENT_ROWS) -> DataFrame:
    """Add ``attempt_n``, the 1-based position in sequence order."""
    return sequenced(term, hot_rows).select(*term.columns, "attempt_n")


def approval_by_attempt(numbered: DataFrame, n: int = 10) -> DataFrame:
    """Attempts, approvals and rate for the ``n`` smallest attempt numbers."""
    out = (
        numbered.where(F.col("attempt_n").isNotNull())
        .groupBy("attempt_n")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.coalesce(F.sum("is_approved"), F.lit(0)).cast("bigint").alias("approvals"),
        )
        .withColumn("approval_rate", F.col("approvals") / F.col("attempts"))
    )
    return out.orderBy("attempt_n").limit(n)


def next_attempt_outcome(term: DataFrame, hot_rows: int = HOT_INSTALLMENT_ROWS) -> DataFrame:
    """Per failed attempt: outcome of the next failure and of the next attempt.

    ``next_status`` looks only at later failures of the installment (the
    published measure, 0 or null by construction); ``true_next_status`` is
    the outcome of the very next terminal attempt.
    """
    out = sequenced(term, hot_rows).select(*term.columns, "next_status", "true_next_status")
    return failed_with_next_outcomes(out)


def failed_with_next_outcomes(seq: DataFrame) -> DataFrame:
    """Failed attempts of an already sequenced table."""
    return seq.where(_failed())


def error_recovery(outcomes: DataFrame, n: int = 30) -> DataFrame:
    """Per cleaned message: occurrences and mean next outcomes, top ``n``."""
    per = outcomes.groupBy("error_message").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.avg("next_status").alias("next_attempt_ar"),
        F.avg("true_next_status").alias("recovery_rate"),
    )
    return per.orderBy(F.col("occurrences").desc(), F.col("error_message").asc_nulls_last()).limit(n)


def retry_interval_bucket(time: Column, prev_time: Column) -> Column:
    """Bucket of the time since the previous attempt; null if either is unknown."""
    gap = F.unix_micros(time) - F.unix_micros(prev_time)
    out = None
    for upper, label in RETRY_INTERVAL_BUCKETS:
        cond = F.lit(True) if upper is None else gap < F.lit(upper * 3_600_000_000)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(gap.isNotNull(), out)


def retry_interval_approval(seq: DataFrame) -> DataFrame:
    """Approval of retries by the time since the installment's previous attempt.

    Retries are attempts numbered 2 or more; a retry whose own or previous
    time is unknown forms the null bucket. Buckets come out shortest first.
    """
    retries = seq.where(F.col("attempt_n") >= 2)
    bucket = retry_interval_bucket(F.col("event_time"), F.col("prev_time"))
    out = (
        retries.groupBy(bucket.alias("interval_bucket"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.coalesce(F.sum("is_approved"), F.lit(0)).cast("bigint").alias("approvals"),
        )
        .withColumn("approval_rate", F.col("approvals") / F.col("attempts"))
    )
    rank = F.array_position(F.array(*[F.lit(label) for _, label in RETRY_INTERVAL_BUCKETS]), F.col("interval_bucket"))
    return out.orderBy(rank.asc_nulls_last())


def installment_time_to_collect(term: DataFrame) -> DataFrame:
    """How long collected installments took, by the gateway that collected them.

    Per installment (an aggregate, so an installment of any size is combined
    map-side): the time of its first terminal attempt and of its first
    approved attempt, both in sequence order, and the gateway of the latter.
    The elapsed time uses the retry-interval buckets; collection on the
    first attempt falls in '0-1h', and an unknown time gives the null bucket.
    One row per gateway and bucket with the installment count and its share
    of the gateway's collected installments.
    """
    key = order_key()
    approved = F.col("is_approved") == 1
    per = (
        term.where(_has_installment())
        .groupBy("installment_id")
        .agg(
            F.min_by("event_time", key).alias("first_time"),
            F.min_by(F.struct("event_time", "collection_gateway"), F.when(approved, key)).alias("_collect"),
        )
        .where(F.col("_collect").isNotNull())
    )
    bucket = retry_interval_bucket(F.col("_collect.event_time"), F.col("first_time"))
    out = per.groupBy(F.col("_collect.collection_gateway").alias("gateway"), bucket.alias("time_bucket")).agg(
        F.count(F.lit(1)).alias("installments")
    )
    # Windows here run over the aggregated (gateway, bucket) rows only.
    share = F.col("installments") / F.sum("installments").over(Window.partitionBy("gateway"))
    rank = F.array_position(F.array(*[F.lit(label) for _, label in RETRY_INTERVAL_BUCKETS]), F.col("time_bucket"))
    return out.withColumn("share", share).orderBy(F.col("gateway").asc_nulls_last(), rank.asc_nulls_last())


def _switched() -> Column:
    return F.col("prev_psp").isNotNull() & ~F.col("payment_processor").eqNullSafe(F.col("prev_psp"))


def flag_processor_switch(term: DataFrame, hot_rows: int = HOT_INSTALLMENT_ROWS) -> DataFrame:
    """Add ``prev_psp`` and ``psp_switched``."""
    out = sequenced(term, hot_rows).select(*term.columns, "prev_psp")
    return out.withColumn("psp_switched", _switched())


def number_and_flag_switch(term: DataFrame, hot_rows: int = HOT_INSTALLMENT_ROWS) -> DataFrame:
    """``attempt_n``, ``prev_psp`` and ``psp_switched`` in one pass."""
    out = sequenced(term, hot_rows).select(*term.columns, "attempt_n", "prev_psp")
    return out.withColumn("psp_switched", _switched())


def processor_switch_effect(flagged: DataFrame) -> DataFrame:
    """Approval of retries that stayed on the same processor vs. switched."""
    retries = flagged.where(F.col("attempt_n") >= 2)
    grouped = retries.withColumn(
        "switch_group", F.when(F.col("psp_switched"), "Switched PSP").otherwise("Same PSP")
    )
    out = grouped.groupBy("switch_group").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum("is_approved"), F.lit(0)).cast("bigint").alias("approvals"),
    )
    return out.withColumn("ar", rounded_pct(F.col("approvals"), F.col("attempts"))).orderBy("switch_group")


def processor_switch_by_error(seq: DataFrame) -> DataFrame:
    """Same-versus-switched retry approval, per the previous attempt's error.

    Splits ``processor_switch_effect`` by the cleaned error message of the
    attempt before each retry (null when it had none), to show which
    declines another processor recovers and which no processor does.
    Busiest groups first.
    """
    retries = seq.where(F.col("attempt_n") >= 2)
    grouped = retries.withColumn(
        "switch_group", F.when(_switched(), "Switched PSP").otherwise("Same PSP")
    )
    out = grouped.groupBy("prev_error", "switch_group").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum("is_approved"), F.lit(0)).cast("bigint").alias("approvals"),
    )
    out = out.withColumn("ar", rounded_pct(F.col("approvals"), F.col("attempts")))
    return out.orderBy(F.col("attempts").desc(), F.col("prev_error").asc_nulls_last(), "switch_group")


def with_previous_error(term: DataFrame, hot_rows: int = HOT_INSTALLMENT_ROWS) -> DataFrame:
    """``attempt_n`` and the previous attempt's cleaned error, in one pass."""
    return sequenced(term, hot_rows).select(*term.columns, "attempt_n", "prev_error")


def transactions_from_events(
    term: DataFrame, bins: DataFrame, hot_rows: int = HOT_INSTALLMENT_ROWS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each numbered terminal card attempt as a routing transaction.

    ``keep`` names columns of the attempt that the transaction carries along.
    """
    numbered = with_previous_error(term.where(_has_installment()), hot_rows)
    enriched = enrich_with_bins(numbered, bins)
    return enriched.select(
        F.col("event_id").alias("tx_id"),
        F.col("installment_amount").alias("amount"),
        F.col("issuer"),
        F.col("card_funding_type").alias("funding_type"),
        F.col("collection_gateway").alias("gateway"),
        F.lit(False).alias("is_cron"),
        F.col("prev_error").alias("error_message"),
        F.col("attempt_n").alias("attempt_number"),
        *keep,
    )


def after_hard_decline(term: DataFrame, hot_rows: int = HOT_INSTALLMENT_ROWS) -> DataFrame:
    """Attempts of an installment made right after a hard-declined attempt.

    Errors are judged before the rows are sequenced, so that a short mark is
    shuffled instead of the message.
    """
    error = F.col("error_message")
    marked = term.where(_has_installment()).withColumns(
        {"_own_error": error, "error_message": F.when(is_hard_decline(error), F.lit("hard"))}
    )
    after = sequenced(marked, hot_rows).where(F.col("prev_error").isNotNull())
    return after.withColumn("error_message", F.col("_own_error")).select(*term.columns)


def nth_failure(term: DataFrame, gateway: str, failures: int = 2, hot_rows: int = HOT_INSTALLMENT_ROWS) -> DataFrame:
    """The ``failures``-th failure on ``gateway`` of each installment."""
    rows = term.where(
        _has_installment()
        & (F.col("payment_status") == "failed")
        & (F.col("collection_gateway") == gateway)
    )
    numbered = sequenced(rows, hot_rows)
    return numbered.where(F.col("attempt_n") == failures).select("installment_id", "event_id", "event_time")
