"""End-to-end jobs that publish tables.

The cleaned event table is the hub: it is written once, partitioned by event
date, and every analysis reads it back with column pruning. A report or a
replay therefore scans the raw log once, and a lost executor costs a re-read
of Parquet rather than a recomputation of the cleaning.

The ingest job records which raw files (names, sizes, modification times)
and which cleaning rules the table was built from. Reports reuse the table
while that record still matches the raw log and clean it again otherwise, so
a new export, a changed file or a change of rules always triggers a rebuild.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import approval as A
from cardpulse.operators import routing as R
from cardpulse.operators import sequences as S
from cardpulse.operators.installments import next_attempt_plan
from cardpulse.operators.learning import learn_policy, processor_priors
from cardpulse.operators.prepare import (
    CLEAN_EVENT_COLUMNS,
    enrich_with_bins,
    normalized_issuer,
    clean_strings,
    parse_event_time,
    terminal_attempts,
    unparseable_time_rows,
)
from cardpulse.operators.scoring import DEFAULT_CUTOFF, ProcessorScores, charges, score_quality
from cardpulse.functions import normalize_bin
from cardpulse.plans.data import PaymentData
from cardpulse.sources import (
    file_fingerprint,
    marker_matches,
    output_path,
    source_row_counts,
    stored_once,
    write_and_reload,
    write_marker,
    write_table,
)

CLEAN_EVENTS_TABLE = "payment_events_clean"
QUARANTINE_TABLE = "payment_events_quarantine"
# Record of the raw files and rules the cleaned table was built from.
CLEAN_SOURCE_MARKER = "payment_events_clean_source"
# Raise when the cleaning rules change, so tables built by older rules are rebuilt.
CLEANING_RULES_VERSION = 1


def ingest_payment_events(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean and type the attempt log; write it partitioned by event date.

    Rows whose timestamp text is present but unparseable are also written,
    unchanged, to a quarantine table. Both writes replace an earlier run's
    output, so a rerun over the same input gives the same tables.
    """
    d = PaymentData(spark, data_dir, fmt)
    marker = output_path(spark, data_dir, CLEAN_SOURCE_MARKER)
    # Taken before the scan: if the log changes during the run, the record
    # describes the older files and the next report cleans again.
    source = file_fingerprint(spark, d.path("payment_events"))
    write_marker(spark, marker, CLEANING_RULES_VERSION, None)
    # The quarantine holds a small fraction of rows, so it is written from
    # its own scan of the log (a filter, no shuffle) rather than by keeping
    # the whole parsed log in executor memory and disk for both writes.
    bad = unparseable_time_rows(d.raw_events)
    write_table(bad, output_path(spark, data_dir, QUARANTINE_TABLE))
    timed = parse_event_time(cluster_by_event_date(d.raw_events))
    clean = clean_strings(timed).withColumn("bin", normalize_bin("bin")).select(*CLEAN_EVENT_COLUMNS, "event_date")
    path = output_path(spark, data_dir, CLEAN_EVENTS_TABLE)
    written = write_and_reload(spark, clean, path, partition_by=["event_date"])
    write_marker(spark, marker, CLEANING_RULES_VERSION, source)
    return written.select(*CLEAN_EVENT_COLUMNS, "event_date")


def cleaned_events(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The cleaned event table, cleaned again only when the raw log changed.

    Compares the raw files with the record the last ingest left; on a match
    the stored table is read, otherwise the ingest job runs first.
    """
    d = PaymentData(spark, data_dir, fmt)
    marker = output_path(spark, data_dir, CLEAN_SOURCE_MARKER)
    source = file_fingerprint(spark, d.path("payment_events"))
    if marker_matches(spark, marker, CLEANING_RULES_VERSION, source):
        stored = spark.read.parquet(output_path(spark, data_dir, CLEAN_EVENTS_TABLE))
        return stored.select(*CLEAN_EVENT_COLUMNS, "event_date")
    return ingest_payment_events(spark, data_dir, fmt)


def cluster_by_event_date(raw: DataFrame) -> DataFrame:
    """Range-partition the raw log by event day, then attempt id.

    One shuffle that gives each task a contiguous slice of days, so the date-partitioned
    write produces a few large files per day instead of one small file per
    task and day. The attempt id splits a busy day over several tasks, so no
    day lands in a single task.
    """
    day_text = F.substring(F.col("event_timestamp"), 1, 10)
    return raw.repartitionByRange(day_text, F.col("event_id"))


def ingest_card_bins(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    d = PaymentData(spark, data_dir, fmt)
    return write_and_reload(spark, d.bins, output_path(spark, data_dir, "card_bins"))


def ingest_loans(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    d = PaymentData(spark, data_dir, fmt)
    return write_and_reload(spark, d.loans, output_path(spark, data_dir, "loans"))


def route_and_store(
    spark: SparkSession, data_dir: str, knob: float = R.DEFAULT_KNOB, guardrail: float = R.DEFAULT_GUARDRAIL
) -> DataFrame:
    """Route the transaction table and write the decisions table."""
    R.check_dials(knob, guardrail)
    d = PaymentData(spark, data_dir)
    decisions = R.route_transactions(d.transactions, d.policy(knob, guardrail))
    return write_and_reload(spark, decisions, output_path(spark, data_dir, "routing_decisions")).select(
        *R.DECISION_COLUMNS
    )


def learn_and_store_policy(spark: SparkSession, data_dir: str, min_attempts: int = 1000) -> DataFrame:
    """Measure the routing policy from history and write it as a table."""
    d = PaymentData(spark, data_dir)
    learned = learn_policy(d.enriched_term, d.term, min_attempts)
    return write_and_reload(spark, learned, output_path(spark, data_dir, "learned_policy")).orderBy("issuer", "psp")


def learned_policy(d: PaymentData, min_attempts: int = 1000, knob: float = R.DEFAULT_KNOB,
                   guardrail: float = R.DEFAULT_GUARDRAIL) -> R.Policy:
    """A routing policy whose rates, priors and shares come from the history.

    Fees, tie order and cron order stay those of the processor table; the
    prior rate and traffic share of each processor and the issuer-by-processor
    rates are measured. Low-approval flags are kept from the given matrix.
    """
    given = d.policy(knob, guardrail)
    # Stored, so that routing reads a small table instead of the history.
    learned = stored_once(learn_policy(d.enriched_term, d.term, min_attempts), "learned-policy")
    known = F.col("psp").isin([p.psp for p in given.processors])
    priors = {r["psp"]: (r["prior_rate"], r["traffic_share"]) for r in processor_priors(d.term).where(known).collect()}
    procs = tuple(
        R.ProcessorTerms(
            p.psp,
            p.fee,
            round(priors[p.psp][0], 3) if p.psp in priors else p.prior_rate,
            p.tie_order,
            p.cron_order,
            round(priors[p.psp][1], 3) if p.psp in priors else 0.0,
        )
        for p in given.processors
    )
    low = (
        d.issuer_matrix.select(normalized_issuer("issuer").alias("issuer"), "low_approval")
        .groupBy("issuer")
        .agg(F.bool_or("low_approval").alias("low_approval"))
    )
    # Both sides are one row per issuer (and processor); the planner picks the join.
    matrix = learned.select("issuer", "psp", "rate").join(low, "issuer", "left").select(
        "issuer", "psp", "rate", F.coalesce("low_approval", F.lit(False)).alias("low_approval")
    )
    return R.Policy(procs, matrix, knob, guardrail)


def route_with_learned_policy(spark: SparkSession, data_dir: str, min_attempts: int = 1000) -> DataFrame:
    """Route the transactions with the given and with the learned policy.

    One row per policy ('given', 'learned') and chosen processor:
    transactions, amount, fee if approved and the mean expected approval
    rate of the choices that have a matrix rate.
    """
    d = PaymentData(spark, data_dir)
    parts = []
    for name, policy in (("given", d.policy()), ("learned", learned_policy(d, min_attempts))):
        decisions = R.routed_frame(d.transactions, policy)
        parts.append(
            decisions.groupBy("recommended_psp").agg(
                F.count(F.lit(1)).alias("transactions"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
                F.sum(F.col("amount").cast("double") * F.col("expected_cost_pct")).alias("fee_if_approved"),
                F.avg("expected_ar").alias("mean_expected_ar"),
            ).select(F.lit(name).alias("policy"), "*")
        )
    return parts[0].unionByName(parts[1]).orderBy("policy", "recommended_psp")


def learned_processor_scores(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Score all processors for the attempts from ``cutoff`` on by what was learned before it.

    A run has a folder of its own, ``processor_scores-<id>``: ``scores``, the fitted
    ``model`` for later scoring (``ProcessorScores.load``), and ``quality``, its
    error beside that of past approval rates.
    """
    d = PaymentData(spark, data_dir)
    rows = stored_once(charges(d.term), "charges")
    past, later = rows.where(F.col("event_time") < F.lit(cutoff)), rows.where(F.col("event_time") >= F.lit(cutoff))
    run = output_path(spark, data_dir, f"processor_scores-{uuid.uuid4().hex}")
    learned = ProcessorScores.learn(past)
    learned.save(f"{run}/model")
    scores = write_and_reload(spark, learned.score(later, d.policy()), f"{run}/scores")
    write_table(score_quality(scores, past, later), f"{run}/quality")
    return scores


def plan_next_attempts(
    spark: SparkSession, data_dir: str, knob: float = R.DEFAULT_KNOB, guardrail: float = R.DEFAULT_GUARDRAIL
) -> DataFrame:
    """Decide the next charge of each unpaid installment and write the plan table."""
    R.check_dials(knob, guardrail)
    d = PaymentData(spark, data_dir)
    plan = next_attempt_plan(d.term, d.bins, d.policy(knob, guardrail))
    return write_and_reload(spark, plan, output_path(spark, data_dir, "next_attempt_plan"))


def routing_backtest(
    spark: SparkSession, data_dir: str, knob: float = R.DEFAULT_KNOB, guardrail: float = R.DEFAULT_GUARDRAIL
) -> DataFrame:
    """Decide every past attempt anew, store each decision beside its outcome, and compare."""
    R.check_dials(knob, guardrail)
    d = PaymentData(spark, data_dir)
    attempts = S.transactions_from_events(d.term, d.bins, keep=R.OUTCOME_COLUMNS)
    decisions = R.backtest_decisions(attempts, d.policy(knob, guardrail))
    return R.backtest_gain(write_and_reload(spark, decisions, output_path(spark, data_dir, "backtest_decisions")))


def cleaned_card_rows(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> tuple[PaymentData, DataFrame]:
    """Card rows of the cleaned table (built first if missing or stale)."""
    d = PaymentData(spark, data_dir, fmt)
    clean = cleaned_events(spark, data_dir, fmt)
    return d, d.card_from(clean)


def replay_routing_on_events(
    spark: SparkSession, data_dir: str, knob: float = R.DEFAULT_KNOB, guardrail: float = R.DEFAULT_GUARDRAIL
) -> DataFrame:
    """Attempts -> transactions -> decisions table -> totals per processor."""
    R.check_dials(knob, guardrail)
    d, card = cleaned_card_rows(spark, data_dir)
    policy = d.policy(knob, guardrail)
    tx = S.transactions_from_events(terminal_attempts(card), d.bins)
    routed = R.routed_frame(tx, policy).select(*R.DECISION_COLUMNS, "amount", "stop_kind")
    stored = write_and_reload(spark, routed, output_path(spark, data_dir, "replayed_decisions"))
    amount = F.col("amount")
    out = stored.groupBy("recommended_psp").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
        F.sum(F.when(amount.isNotNull(), amount.cast("double") * F.col("expected_cost_pct"))).alias("fee_if_approved"),
        F.count_if(F.col("stop_kind") == "hard").alias("stopped_hard"),
        F.count_if(F.col("stop_kind") == "cap").alias("stopped_cap"),
    )
    return out.orderBy("recommended_psp")


# ---- reports -----------------------------------------------------------------

REPORT_COLUMNS = ["section", "group_key", "metric", "value"]


def _key(cols: list[str]) -> Column:
    if not cols:
        return F.lit("all")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def melt(section: str, df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Long form of a small result: one row per group and metric."""
    cells = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return df.select(F.lit(section).alias("section"), _key(keys).alias("group_key"), F.inline(cells))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CUT_METRICS = ["attempts", "approvals", "approval_rate"]
AR_METRICS = ["attempts", "approvals", "ar"]

# Single- and two-key cuts of the baseline, computed in one pass.
BASELINE_CUTS = [
    ("approval_by_processor", ["payment_processor"]),
    ("approval_by_gateway", ["collection_gateway"]),
    ("approval_by_amount_tier", ["amount_tier"]),
    ("approval_by_hour_bucket", ["hour_bucket"]),
    ("approval_by_processor_gateway", ["payment_processor", "collection_gateway"]),
]


def _grouping_sets(rows: DataFrame, cuts: list[tuple[str, list[str]]]) -> tuple[DataFrame, list[int]]:
    """Attempts and approvals of every cut in one aggregation, and each cut's grouping id.

    Grouping sets expand each row once per cut before the partial
    aggregation, so the shuffle carries partial counts, not rows.
    """
    cols = sorted({c for _, keys in cuts for c in keys})
    sets = [[F.col(c) for c in keys] for _, keys in cuts]
    agg = rows.groupingSets(sets, *cols).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("is_approved").cast("bigint").alias("approvals"),
        F.grouping_id().alias("_gid"),
    )
    gids = [sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys) for _, keys in cuts]
    return agg, gids


def cut_counts_in_one_pass(
    rows: DataFrame, cuts: list[tuple[str, list[str]]]
) -> dict[str, DataFrame]:
    """Attempts and approvals of several cuts with one scan and one exchange.

    The aggregated counts (one row per group of each cut, a small table) are
    stored once and every cut reads them back, so a report with
    several sections over the cuts aggregates the events once. Returns one
    DataFrame of (keys, attempts, approvals) per cut.
    """
    agg, gids = _grouping_sets(rows, cuts)
    stored = stored_once(agg, "cut-counts")
    return {
        name: stored.where(F.col("_gid") == gid).select(*keys, "attempts", "approvals")
        for (name, keys), gid in zip(cuts, gids)
    }


def cuts_in_one_pass(term: DataFrame, cuts: list[tuple[str, list[str]]]) -> DataFrame:
    """Several approval cuts in one pass, in long form.

    Section and group key are read from each aggregated row's grouping id,
    so the whole result comes from one aggregation without splitting it.
    """
    agg, gids = _grouping_sets(term, cuts)
    gid = F.col("_gid")
    (first_name, first_keys), rest = cuts[0], list(zip(cuts[1:], gids[1:]))
    section = F.when(gid == gids[0], F.lit(first_name))
    group_key = F.when(gid == gids[0], _key(first_keys))
    for (name, keys), g in rest:
        section = section.when(gid == g, F.lit(name))
        group_key = group_key.when(gid == g, _key(keys))
    rate = A.ratio(F.col("approvals"), F.col("attempts"))
    cells = F.array(
        *[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"))
          for m, v in zip(CUT_METRICS, [F.col("attempts"), F.col("approvals"), rate])]
    )
    return agg.select(section.alias("section"), group_key.alias("group_key"), F.inline(cells))


def baseline_analysis_report(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The baseline analysis as one job, in long form.

    Sections: source row counts, card and cron shares, headline attempt and
    installment rates, single-key cuts, approval by attempt number and error
    recovery. Columns: section, group_key, metric, value.
    """
    d = PaymentData(spark, data_dir, fmt)
    clean = cleaned_events(spark, data_dir, fmt)
    card = d.card_from(clean)
    term = terminal_attempts(card)
    enriched = enrich_with_bins(term, d.bins)
    outcomes = A.installment_outcomes(term)
    # Two sections read the sequence, so it is worked out once and stored.
    sequence = S.sequenced(term).select("payment_status", "is_approved", "error_message", *S.SEQUENCE_COLUMNS)
    seq = stored_once(sequence, "attempt-sequence")
    parts = [
        melt("source_rows", source_row_counts(d.raw_events, d.loans, d.raw_bins), ["source"], ["n"]),
        melt("card_share", A.card_share(clean), [], ["total_rows", "card_rows", "card_pct"]),
        melt("cron_share", A.cron_share(card), [], ["cron_rows", "card_rows", "cron_pct"]),
        melt(
            "attempt_approval_rate",
            A.attempt_approval_rate(card),
            [],
            ["card_rows", "terminal_rows", "approvals", "rate_all_rows", "rate_terminal"],
        ),
        melt(
            "installment_approval_rate",
            A.installment_approval_rate(outcomes),
            [],
            ["installments", "collected", "installment_rate"],
        ),
        cuts_in_one_pass(term, BASELINE_CUTS),
        melt("approval_by_issuer", A.approval_by(enriched, ["issuer"]), ["issuer"], CUT_METRICS),
        melt("approval_by_attempt", S.approval_by_attempt(seq, 10), ["attempt_n"], CUT_METRICS),
        melt(
            "error_recovery",
            S.error_recovery(S.failed_with_next_outcomes(seq), 30),
            ["error_message"],
            ["occurrences", "next_attempt_ar", "recovery_rate"],
        ),
    ]
    return _stack(parts).select(*REPORT_COLUMNS)


# Cuts of the deep dive over enriched terminal attempts, in one pass.
DEEP_DIVE_CUTS = [
    ("approval_by_processor_funding", ["payment_processor", "card_funding_type"]),
    ("approval_by_processor_funding_tier", ["payment_processor", "card_funding_type", "coarse_tier"]),
    ("approval_by_processor_cron_funding", ["payment_processor", "is_cron_gateway", "card_funding_type"]),
    ("issuer_processor_cells", ["issuer", "payment_processor"]),
]


def _with_ar(counts: DataFrame) -> DataFrame:
    return counts.withColumn("ar", A.rounded_pct(F.col("approvals"), F.col("attempts")))


def matrix_from_cells(cells: DataFrame, min_attempts: int) -> DataFrame:
    """The issuer-by-processor matrix from per-(issuer, processor) counts.

    Issuer totals include rows without a processor, so the volume threshold
    is applied to the aggregated cells rather than to the attempts.
    """
    psp = F.col("payment_processor")
    aggs = [F.sum("attempts").alias("total_attempts")]
    for p in A.MATRIX_PROCESSORS:
        name = p.replace("-", "_")
        aggs.append(
            F.max(F.when(psp == p, A.rounded_pct(F.col("approvals"), F.col("attempts")))).alias(f"ar_{name}")
        )
    per = cells.where(F.col("issuer").isNotNull()).groupBy("issuer").agg(*aggs)
    cols = ["issuer"] + [f"ar_{p.replace('-', '_')}" for p in A.MATRIX_PROCESSORS] + ["total_attempts"]
    return per.where(F.col("total_attempts") >= min_attempts).select(*cols)


def deep_dive_analysis_report(
    spark: SparkSession, data_dir: str, min_attempts: int = 1000, fmt: str = "parquet"
) -> DataFrame:
    """The deep-dive analysis as one job, in long form.

    Sections: BIN match rate, processor-by-funding cut and its wide form,
    volume concentration, tier and cron cuts of credit and debit attempts,
    agent-dashboard failure reasons, the issuer-by-processor matrix and the
    processor switch effect. Columns: section, group_key, metric, value.
    The four cuts of enriched attempts share one scan (grouping sets); the
    credit/debit restriction is a filter on the funding key of the groups.
    """
    d, card = cleaned_card_rows(spark, data_dir, fmt)
    term = terminal_attempts(card)
    enriched_card = enrich_with_bins(card, d.bins)
    enriched = terminal_attempts(enriched_card)
    counts = cut_counts_in_one_pass(enriched, DEEP_DIVE_CUTS)
    proc_funding = _with_ar(counts["approval_by_processor_funding"])
    pivot = A.funding_pivot(proc_funding)
    credit_debit = F.col("card_funding_type").isin("credit", "debit")
    tier_cron = []
    for name, keys in DEEP_DIVE_CUTS[1:3]:
        tier_cron.append(melt(name, _with_ar(counts[name].where(credit_debit)), keys, AR_METRICS))
    matrix = matrix_from_cells(counts["issuer_processor_cells"], min_attempts)
    parts = [
        melt("bin_match_rate", A.bin_match_rate(enriched_card), [], ["enriched_rows", "with_funding", "match_pct"]),
        melt("approval_by_processor_funding", proc_funding, ["payment_processor", "card_funding_type"], AR_METRICS),
        melt("funding_pivot", pivot, ["payment_processor"], [c for c in pivot.columns if c != "payment_processor"]),
        melt(
            "volume_concentration",
            A.volume_concentration(term),
            ["payment_processor"],
            ["attempts", "approvals", "total_amount", "approved_amount", "share_of_attempts", "share_of_approvals", "ar"],
        ),
        *tier_cron,
        melt("top_failure_reasons", A.top_failure_reasons(term), ["error_message"], ["occurrences"]),
        melt(
            "issuer_processor_matrix",
            matrix,
            ["issuer"],
            [f"ar_{p.replace('-', '_')}" for p in A.MATRIX_PROCESSORS] + ["total_attempts"],
        ),
        melt(
            "processor_switch_effect",
            S.processor_switch_effect(S.number_and_flag_switch(term)),
            ["switch_group"],
            AR_METRICS,
        ),
    ]
    return _stack(parts).select(*REPORT_COLUMNS)
