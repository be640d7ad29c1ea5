"""Cuts, matrices and routing explanations on a few attempts worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardpulse.operators import approval as A
from cardpulse.operators import routing as R
from cardpulse.operators.learning import learn_policy
from cardpulse.operators.prepare import enrich_with_bins, high_volume_issuer_attempts, with_cron_flags, with_tiers
from cardpulse.operators.sequences import transactions_from_events
from cardpulse.sources import source_row_counts
from tests.attempts import attempts, bins, policy

CARDS = [("4", "Big", "credit"), ("5", "Small", "debit")]


@pytest.fixture(scope="module")
def enriched(spark):
    """Big: 2 of 3 approved at psp-c, 1 of 2 at psp-o, 1 failed elsewhere. Small: 1 of 1 at psp-c."""
    rows = [
        (1, 1, "01 05:59", "complete", {"payment_processor": "psp-c", "bin": "4", "installment_amount": "2000"}),
        (2, 1, "01 06:00", "complete", {"payment_processor": "psp-c", "bin": "4", "installment_amount": "2000.01"}),
        (3, 2, "01 12:00", "failed", {"payment_processor": "psp-c", "bin": "4", "collection_gateway": "cron"}),
        (4, 2, "01 18:00", "complete", {"payment_processor": "psp-o", "bin": "4", "collection_gateway": "cron"}),
        (5, 3, "01 23:59", "failed", {"payment_processor": "psp-o", "bin": "4"}),
        (6, 3, None, "failed", {"payment_processor": None, "bin": "4"}),
        (7, 4, "01 08:00", "complete", {"payment_processor": "psp-c", "bin": "5"}),
        (8, 4, "01 08:00", "failed", {"payment_processor": "psp-c", "bin": None}),
    ]
    listed = [(b, issuer, funding, None, None) for b, issuer, funding in CARDS]
    dimension = spark.createDataFrame(listed, bins(spark, [("4", "x")]).schema)
    return with_tiers(with_cron_flags(enrich_with_bins(attempts(spark, rows), dimension)))


def test_row_counts_and_buckets(spark, enriched):
    one, none = spark.range(3), spark.range(0)
    assert {tuple(r) for r in source_row_counts(one, none, one).collect()} == {("payment_events", 3), ("loans", 0), ("card_bins", 3)}
    buckets = {r.event_id: r.hour_bucket for r in enriched.collect()}
    assert [buckets[k] for k in range(1, 7)] == ["00-06 UTC", "06-12 UTC", "12-18 UTC", "18-24 UTC", "18-24 UTC", None]
    # Two attempts of cron gateways, and three more between six and noon.
    assert tuple(A.cron_share(enriched).first()) == (5, 8, 62.5)


def test_volume_threshold_is_inclusive(enriched):
    assert high_volume_issuer_attempts(enriched, 6).count() == 6
    assert high_volume_issuer_attempts(enriched, 7).count() == 0


def test_cuts_by_funding(enriched):
    cut = A.approval_pct_by(enriched, ["payment_processor", "card_funding_type"])
    wide = {r.payment_processor: r for r in A.funding_pivot(cut).collect()}
    assert (wide["psp-c"].ar_credit, wide["psp-c"].attempts_credit, wide["psp-c"].ar_debit) == (66.7, 3, 100.0)
    assert (wide["psp-o"].ar_credit, wide["psp-o"].ar_debit, wide["psp-o"].attempts_debit) == (50.0, None, None)
    known = A.credit_debit_only(enriched)
    tiers = {tuple(r)[:5] for r in A.approval_pct_by(known, ["payment_processor", "card_funding_type", "coarse_tier"]).collect()}
    assert {("psp-c", "credit", "1k-2k", 1, 1), ("psp-c", "credit", "2k+", 1, 1), ("psp-c", "credit", "0-200", 1, 0)} < tiers
    cron = {tuple(r)[:5] for r in A.approval_pct_by(known, ["payment_processor", "is_cron_gateway", "card_funding_type"]).collect()}
    assert {("psp-c", True, "credit", 1, 0), ("psp-c", False, "credit", 2, 2), ("psp-o", True, "credit", 1, 1)} < cron


def test_volume_concentration(enriched):
    found = {r.payment_processor: r for r in A.volume_concentration(enriched).collect()}
    top = found["psp-c"]
    assert (top.attempts, top.approvals, top.share_of_attempts, top.share_of_approvals, top.ar) == (5, 3, 62.5, 75.0, 60.0)
    assert float(top.total_amount) == 4300.01 and float(top.approved_amount) == 4100.01


def test_issuer_matrix_and_best_processor(spark, enriched):
    (row,) = A.issuer_processor_matrix(enriched, 2).collect()
    assert tuple(row) == ("Big", 66.7, 50.0, None, None, 6)
    ties = spark.createDataFrame([("psp-o", 0), ("psp-c", 1)], "psp string, tie_order int")
    best = {r.issuer: tuple(r)[1:] for r in A.best_processor_by_issuer(enriched, ties, 1).collect()}
    assert best["Small"] == ("psp-c", 1.0, 1.0, 0.0, 1)
    assert best["Big"][:3] == ("psp-c", 2 / 3, 0.5) and best["Big"][4] == 2
    assert [r.issuer for r in A.top_by_rate(A.approval_by(enriched, ["issuer"]), "issuer", 2).collect()] == ["Small", "Big"]


def test_learned_policy(enriched):
    found = {(r.issuer, r.psp): tuple(r)[2:] for r in learn_policy(enriched, enriched, 6).collect()}
    # Seven attempts have a processor.
    assert found == {("big", "psp-c"): (0.667, 0.6, 0.714), ("big", "psp-o"): (0.5, 0.5, 0.286)}


def test_transactions_from_events(spark):
    term = attempts(spark, [(1, 9, "01 08:00", "failed", {"error_message": "Timeout", "bin": "4"}), (2, 9, "01 09:00", "complete"), (3, None, "01 09:00", "failed")])
    found = transactions_from_events(term, bins(spark, [("4", "A"), ("4", "B")]), keep=("is_approved",))
    rows = sorted((r.tx_id, r.issuer, r.error_message, r.attempt_number, r.is_cron, r.is_approved) for r in found.collect())
    assert rows == [(1, "A", None, 1, False, 0), (1, "B", None, 1, False, 0), (2, None, "timeout", 2, False, 1)]


@pytest.fixture(scope="module")
def routed(spark):
    columns = "tx_id long, amount decimal(18,2), issuer string, funding_type string, gateway string, is_cron boolean, error_message string, attempt_number int"
    rows = [
        (1, 100, "Weak", None, "checkout", None, None, 1),
        (2, 100, "Weak", None, "checkout", None, None, 2),
        (3, 100, None, None, "cron", None, None, None),
        (4, 100, None, None, None, None, "expired card", 9),
    ]
    tx = spark.createDataFrame([(r[0], Decimal(r[1]), *r[2:]) for r in rows], columns)
    return tx, policy(spark, [("a", 0.01, 0.5, 0.95), ("b", 0.02, 0.5, 0.05)], [("weak", "b", 0.4, True)])


def test_fees(routed):
    found = {(r.tx_id, r.psp): (r.fee_rate, r.fee_amount, round(r.cost_score, 6)) for r in R.quote_fees(*routed).collect()}
    assert found[1, "a"] == (0.01, 1.0, 1.0) and found[1, "b"] == (0.02, 2.0, 0.0) and len(found) == 8


def test_gates_and_reasons(routed):
    gates, reasons = {}, {}
    for r in R.gate_trace(*routed).orderBy("tx_id", "gate_order").collect():
        gates.setdefault(r.tx_id, []).append(r.state)
    for r in R.decision_reasons(*routed).orderBy("tx_id", "position").collect():
        reasons.setdefault(r.tx_id, []).append(r.reason)
    passed, skipped = "passed", "skipped"
    assert gates == {
        1: [passed] * 6,
        2: [passed, "blocked", skipped, skipped, skipped, "blocked"],
        3: [passed, passed, "modified", "modified", passed, passed],
        4: ["blocked", skipped, skipped, skipped, skipped, "blocked"],
    }
    # Processor a has 95 % of the traffic, beyond the guardrail.
    assert reasons == {
        1: ["issuer_matrix", "low_issuer", "balanced", "guardrail"],
        2: ["retry_cap", "low_issuer"],
        3: ["cron", "no_issuer", "balanced", "guardrail"],
        4: ["hard_decline"],
    }


def test_scenario_impact(spark, routed):
    tx, terms = routed
    columns = "scenario_id int, scenario_kind string, knob double, guardrail double, fee_psp string, fee_delta double, outage_psp string"
    cases = [(1, "grid", 0.5, 0.1, None, None, None), (2, "grid", 0.5, 0.0, None, None, None), (3, "fee_change", 0.5, 0.1, "b", 0.03, None), (4, "outage", 0.5, 0.1, None, None, "b")]
    scenarios = spark.createDataFrame(cases, columns)
    found = {r.scenario_id: tuple(r)[1:] for r in R.scenario_impact(tx, terms, scenarios).collect()}
    # The guardrail sends the first to b. Without it, or without b, a gets it: 10 more collected, 1 less in fees.
    # Cron goes to the first in cron order that is left; the guardrail removes a from its list.
    assert found[1] == (0, 0.0, 0.0)
    assert found[3] == (0, 0.0, 6.0)
    assert found[4][0] == found[2][0] and found[2][1] == found[4][1] == 10.0
    assert set(R.scenario_impact(tx.limit(0), terms, scenarios).collect()) == {(k, 0, 0.0, 0.0) for k in range(1, 5)}


def test_backtest(spark):
    rows = [
        (1, 1, "01 08:00", "complete", {"payment_processor": "a"}),
        (2, 2, "01 08:00", "failed", {"payment_processor": "a"}),
        (3, 3, "01 08:00", "complete", {"payment_processor": "b", "installment_amount": "70"}),
        (4, 4, "01 08:00", "complete", {"payment_processor": None, "installment_amount": None}),
        # A retry after a lost card, which the router would have stopped.
        (5, 5, "01 08:00", "failed", {"payment_processor": "b", "error_message": "the card was reported as lost"}),
        (6, 5, "02 08:00", "complete", {"payment_processor": "a", "installment_amount": "30"}),
    ]
    tx = transactions_from_events(attempts(spark, rows), bins(spark, [("4", "A")]), keep=R.OUTCOME_COLUMNS)
    decisions = R.backtest_decisions(tx, policy(spark, [("a", 0.01, 0.5, 0.1), ("b", 0.02, 0.5, 0.1)]))
    found = {r.recommended_psp: tuple(r)[2:] for r in R.backtest_gain(decisions).collect()}
    assert {k: (*v[:5], float(v[5])) for k, v in found.items()} == {
        "a": (5, 2, 0.5, 2 / 3, pytest.approx(-100 / 6), 70.0),
        "none": (1, 0, None, 1.0, None, 30.0),
    }
