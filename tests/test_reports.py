"""Each section of the two reports equals the standalone job of that name."""

from __future__ import annotations

import pytest

from cardpulse.plans import jobs, queries
from tests.conftest import assert_same_rows, data_dir

FOLDER = "sf0.01"

BASELINE_SECTIONS = {
    "source_rows": ("source_row_counts", ["source"], ["n"]),
    "card_share": ("card_share", [], ["total_rows", "card_rows", "card_pct"]),
    "cron_share": ("cron_share", [], ["cron_rows", "card_rows", "cron_pct"]),
    "attempt_approval_rate": (
        "attempt_approval_rate", [], ["card_rows", "terminal_rows", "approvals", "rate_all_rows", "rate_terminal"]
    ),
    "installment_approval_rate": ("installment_approval_rate", [], ["installments", "collected", "installment_rate"]),
    "approval_by_processor": ("approval_by_processor", ["payment_processor"], jobs.CUT_METRICS),
    "approval_by_gateway": ("approval_by_gateway", ["collection_gateway"], jobs.CUT_METRICS),
    "approval_by_issuer": ("approval_by_issuer", ["issuer"], jobs.CUT_METRICS),
    "approval_by_amount_tier": ("approval_by_amount_tier", ["amount_tier"], jobs.CUT_METRICS),
    "approval_by_hour_bucket": ("approval_by_hour_bucket", ["hour_bucket"], jobs.CUT_METRICS),
    "approval_by_processor_gateway": (
        "approval_by_processor_gateway", ["payment_processor", "collection_gateway"], jobs.CUT_METRICS
    ),
    "approval_by_attempt": ("approval_by_attempt", ["attempt_n"], jobs.CUT_METRICS),
    "error_recovery": ("error_recovery", ["error_message"], ["occurrences", "next_attempt_ar", "recovery_rate"]),
}

DEEP_DIVE_SECTIONS = {
    "bin_match_rate": ("bin_match_rate", [], ["enriched_rows", "with_funding", "match_pct"]),
    "approval_by_processor_funding": (
        "approval_by_processor_funding", ["payment_processor", "card_funding_type"], jobs.AR_METRICS
    ),
    "funding_pivot": (
        "funding_pivot",
        ["payment_processor"],
        ["ar_credit", "ar_debit", "ar_prepaid", "attempts_credit", "attempts_debit", "attempts_prepaid"],
    ),
    "volume_concentration": (
        "volume_concentration",
        ["payment_processor"],
        ["attempts", "approvals", "total_amount", "approved_amount", "share_of_attempts", "share_of_approvals", "ar"],
    ),
    "approval_by_processor_funding_tier": (
        "approval_by_processor_funding_tier", ["payment_processor", "card_funding_type", "coarse_tier"], jobs.AR_METRICS
    ),
    "approval_by_processor_cron_funding": (
        "approval_by_processor_cron_funding", ["payment_processor", "is_cron_gateway", "card_funding_type"],
        jobs.AR_METRICS,
    ),
    "top_failure_reasons": ("top_failure_reasons", ["error_message"], ["occurrences"]),
    "issuer_processor_matrix": (
        "issuer_processor_matrix", ["issuer"], ["ar_psp_c", "ar_psp_o", "ar_psp_e", "ar_psp_d", "total_attempts"]
    ),
    "processor_switch_effect": ("processor_switch_effect", ["switch_group"], jobs.AR_METRICS),
}


@pytest.mark.parametrize(
    "report, sections",
    [("baseline_analysis_report", BASELINE_SECTIONS), ("deep_dive_analysis_report", DEEP_DIVE_SECTIONS)],
)
def test_report_sections_equal_standalone_jobs(spark, report, sections):
    path = data_dir(FOLDER)
    rows = getattr(queries, report)(spark, path).collect()
    assert {r.section for r in rows} == set(sections)
    for section, (job, keys, metrics) in sections.items():
        got = [(r.group_key, r.metric, r.value) for r in rows if r.section == section]
        want = [tuple(r) for r in jobs.melt(section, getattr(queries, job)(spark, path), keys, metrics)
                .select("group_key", "metric", "value").collect()]
        assert_same_rows(got, want)
