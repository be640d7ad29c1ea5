"""One job per question, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder of the payment tables (see ``PaymentData``). Every
function builds its plan from the whole tables and returns a DataFrame with a
fixed schema; jobs that publish a table write it under the shared work folder
and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import approval as A
from cardpulse.operators import monitors as M
from cardpulse.operators import routing as R
from cardpulse.operators import sequences as S
from cardpulse.operators.prepare import (
    CLEAN_EVENT_COLUMNS,
    clean_strings as clean_text_columns,
    high_volume_issuer_attempts as high_volume_rows,
    parse_event_time as add_event_time,
)
from cardpulse.plans import dashboard, event_table, jobs
from cardpulse.plans.data import PaymentData
from cardpulse.sources import source_row_counts as count_sources

DEFAULT_MIN_ATTEMPTS = 1000


def _data(spark: SparkSession, data_dir: str) -> PaymentData:
    return PaymentData(spark, data_dir)


# ---- ingestion -------------------------------------------------------------


def ingest_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_payment_events(spark, data_dir).select(*CLEAN_EVENT_COLUMNS)


def ingest_card_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_card_bins(spark, data_dir)


def ingest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_loans(spark, data_dir)


def merge_event_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_table.merge_event_exports(spark, data_dir).select(*CLEAN_EVENT_COLUMNS)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return count_sources(d.raw_events, d.loans, d.raw_bins)


# ---- cleaning and flags ----------------------------------------------------


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_text_columns(_data(spark, data_dir).raw_events)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_event_time(_data(spark, data_dir).raw_events).select("event_id", "event_time", "hour_utc")


def card_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).card.select(
        "event_id",
        "installment_id",
        "event_time",
        "hour_utc",
        "payment_status",
        "payment_processor",
        "collection_gateway",
        "error_message",
        "installment_amount",
        "bin",
    )


def flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).card.select("event_id", "payment_status", "is_approved", "is_terminal")


def terminal_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).term.select(
        "event_id",
        "installment_id",
        "event_time",
        "payment_status",
        "payment_processor",
        "collection_gateway",
        "error_message",
        "installment_amount",
        "bin",
        "is_approved",
    )


def flag_cron_gateway_or_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).card.select("event_id", "collection_gateway", "hour_utc", "is_cron_broad")


def flag_cron_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).card.select("event_id", "collection_gateway", "is_cron_gateway")


def amount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).card.select("event_id", "installment_amount", "amount_tier", "coarse_tier")


def hour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).card.select("event_id", "hour_utc", "hour_bucket")


def enrich_with_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).enriched_card.select(
        "event_id",
        "bin",
        "payment_status",
        "payment_processor",
        "issuer",
        "card_funding_type",
        "card_type",
        "card_brand",
    )


def high_volume_issuer_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return high_volume_rows(d.enriched_term, DEFAULT_MIN_ATTEMPTS).select(
        "event_id", "issuer", "payment_processor", "card_funding_type", "is_approved"
    )


# ---- cuts --------------------------------------------------------------------


def approval_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_by(_data(spark, data_dir).term, ["payment_type"])


def card_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_share(_data(spark, data_dir).clean)


def cron_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cron_share(_data(spark, data_dir).card)


def installment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.installment_outcomes(_data(spark, data_dir).term)


def attempt_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.attempt_approval_rate(_data(spark, data_dir).card)


def installment_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.installment_approval_rate(A.installment_outcomes(_data(spark, data_dir).term))


def approval_by_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_by(_data(spark, data_dir).term, ["payment_processor"])


def approval_by_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_by(_data(spark, data_dir).term, ["collection_gateway"])


def approval_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_by(_data(spark, data_dir).enriched_term, ["issuer"])


def approval_by_amount_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_by(_data(spark, data_dir).term, ["amount_tier"])


def approval_by_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_by(_data(spark, data_dir).term, ["hour_bucket"])


def approval_by_processor_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_by(_data(spark, data_dir).term, ["payment_processor", "collection_gateway"])


def bin_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bin_match_rate(_data(spark, data_dir).enriched_card)


def _processor_funding(d: PaymentData) -> DataFrame:
    return A.approval_pct_by(d.enriched_term, ["payment_processor", "card_funding_type"])


def approval_by_processor_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _processor_funding(_data(spark, data_dir))


def funding_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.funding_pivot(_processor_funding(_data(spark, data_dir)))


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.volume_concentration(_data(spark, data_dir).term)


def approval_by_processor_funding_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return A.approval_pct_by(
        A.credit_debit_only(d.enriched_term), ["payment_processor", "card_funding_type", "coarse_tier"]
    )


def approval_by_processor_cron_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return A.approval_pct_by(
        A.credit_debit_only(d.enriched_term), ["payment_processor", "is_cron_gateway", "card_funding_type"]
    )


def issuer_processor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return A.issuer_processor_matrix(d.enriched_term, DEFAULT_MIN_ATTEMPTS)


def best_processor_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return A.best_processor_by_issuer(
        d.enriched_term, d.processor_policy.select("psp", "tie_order"), DEFAULT_MIN_ATTEMPTS
    )


def issuer_cron_hour_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.issuer_cron_hour_cut(_data(spark, data_dir).enriched_term)


def cron_gap_by_issuer_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cron_gap_by_issuer_processor(_data(spark, data_dir).enriched_term)


def decline_reasons_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.decline_reasons_by_funding(_data(spark, data_dir).enriched_term, 5)


def top_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return A.top_by_rate(A.approval_by(d.enriched_term, ["issuer"]), "issuer", 20)


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_failure_reasons(_data(spark, data_dir).term)


# ---- sequences ---------------------------------------------------------------


def number_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.number_attempts(_data(spark, data_dir).term).select(
        "event_id", "installment_id", "event_time", "is_approved", "attempt_n"
    )


def approval_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approval_by_attempt(S.number_attempts(_data(spark, data_dir).term), 10)


def retry_interval_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.retry_interval_approval(S.sequenced(_data(spark, data_dir).term))


def installment_time_to_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.installment_time_to_collect(_data(spark, data_dir).term)


def next_attempt_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.next_attempt_outcome(_data(spark, data_dir).term).select(
        "event_id", "installment_id", "error_message", "next_status", "true_next_status"
    )


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.error_recovery(S.next_attempt_outcome(_data(spark, data_dir).term), 30)


def flag_processor_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flag_processor_switch(_data(spark, data_dir).term).select(
        "event_id", "installment_id", "payment_processor", "prev_psp", "psp_switched"
    )


def processor_switch_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.processor_switch_effect(S.number_and_flag_switch(_data(spark, data_dir).term))


def processor_switch_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.processor_switch_by_error(S.sequenced(_data(spark, data_dir).term))


def transactions_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return S.transactions_from_events(d.term, d.bins)


# ---- routing -----------------------------------------------------------------


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.normalize_transactions(_data(spark, data_dir).transactions)


def flag_hard_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flag_hard_declines(_data(spark, data_dir).transactions)


def apply_retry_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.apply_retry_caps(d.transactions, d.policy())


def quote_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.quote_fees(d.transactions, d.policy())


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.score_candidates(d.transactions, d.policy())


def rank_processors(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.rank_processors(d.transactions, d.policy())


def apply_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.apply_guardrail(d.transactions, d.policy())


def apply_cron_order(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.apply_cron_order(d.transactions, d.policy())


def expected_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.expected_outcome(d.transactions, d.policy())


def route_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.route_and_store(spark, data_dir)


def gate_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.gate_trace(d.transactions, d.policy())


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.decision_reasons(d.transactions, d.policy())


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.policy_sweep(d.transactions, d.policy(), d.scenarios)


def learn_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.learn_and_store_policy(spark, data_dir, DEFAULT_MIN_ATTEMPTS)


def route_with_learned_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.route_with_learned_policy(spark, data_dir, DEFAULT_MIN_ATTEMPTS)


def replay_routing_on_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.replay_routing_on_events(spark, data_dir)


def scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return R.scenario_impact(d.transactions, d.policy(), d.scenarios)


def routing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.routing_backtest(spark, data_dir)


def learned_processor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.learned_processor_scores(spark, data_dir)


# ---- installments --------------------------------------------------------------


def next_attempt_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.plan_next_attempts(spark, data_dir)


# ---- monitors ----------------------------------------------------------------


def processor_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return M.processor_rate_alerts(d.term, d.policy())


def issuer_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return M.issuer_rate_anomalies(d.enriched_term, d.issuer_matrix)


def volume_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return M.volume_share_alerts(d.term, d.policy(), R.DEFAULT_GUARDRAIL)


def hard_decline_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hard_decline_surge(_data(spark, data_dir).term)


def retry_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.retry_waste(_data(spark, data_dir).term)


def retry_waste_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return M.retry_waste_cost(d.term, d.policy())


def cron_collection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cron_collection_trend(_data(spark, data_dir).term)


def retry_depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.retry_depth_distribution(A.installment_outcomes(_data(spark, data_dir).term))


def unknown_issuer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return M.unknown_issuer_rate(d.term, d.bins)


def delta_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return M.delta_margin(d.term, d.policy(), M.static_control_arm(F.col("event_id")))


def channel_switch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.channel_switch_candidates(_data(spark, data_dir).term, 2)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return M.data_quality_profile(d.raw_events, d.raw_bins)


def bin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return M.bin_conflicts(d.bins, d.card)


def daily_operator_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.daily_operator_dashboard(spark, data_dir)


# ---- reports -----------------------------------------------------------------


def baseline_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.baseline_analysis_report(spark, data_dir)


def deep_dive_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.deep_dive_analysis_report(spark, data_dir, DEFAULT_MIN_ATTEMPTS)


# ---- streams -----------------------------------------------------------------
