"""A ten-row attempt log with padding, case variants, ties and nulls.

The rows are made up for the test; expected values were worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import approval as A
from cardpulse.operators import sequences as S
from cardpulse.operators.prepare import (
    card_events,
    clean_events,
    enrich_with_bins,
    prepare_bins,
    terminal_attempts,
    with_cron_flags,
    with_tiers,
)
from cardpulse.sources import PAYMENT_EVENTS_SCHEMA, schema_ddl

# event_id, installment_id, timestamp, status, processor, type, method, gateway, error, code, amount, bin
ROWS = [
    (1, 1, "2026-03-01 05:59:59 UTC", " FAILED ", "psp-o", "installment", "card", "checkout", "Insufficient funds", None, "200", None),
    (2, 1, "2026-03-01 06:00:00.250 UTC", "failed", "PSP-O", "installment", "Card", "checkout", "insufficient funds\t", None, "200", None),
    (3, 1, "2026-03-01 12:59:59 UTC", "complete", "psp-c", "installment", "card", "nextpayment", None, None, "200", "411111"),
    (4, 2, "2026-03-01 13:00:00 UTC", "pending", "psp-c", "installment", "card", "cron", None, None, "200.01", "411111"),
    (5, 2, "2026-03-01 13:00:01 UTC", "complete", "psp-c", "installment", "card", "cron", "  ", None, "200.01", "411111.0"),
    (6, 3, "2026-03-02 18:00:00 UTC", "failed", "psp-e", "installment", "card", "admin-dashboard-nextpayment", "timeout", None, None, "522222"),
    (7, 3, "2026-03-02 18:00:00 UTC", "failed", None, "installment", "card", "admin-dashboard-nextpayment", None, None, "5000", "522222"),
    (8, 4, "2026-03-03 00:00:00 UTC", "complete", "psp-e", "installment", "card", "auto-debit", None, None, "0", "999999"),
    (9, None, "2026-03-03 01:00:00 UTC", "failed", "psp-d", "installment", "card", None, "expired_card", None, "5000.01", None),
    (10, 5, "2026-03-03 02:00:00 UTC", "complete", "psp-o", "installment", "spei", "checkout", None, None, "700", None),
]


@pytest.fixture(scope="module")
def frames(spark):
    raw = spark.createDataFrame(
        [r[:10] + (r[10], r[11]) for r in ROWS],
        schema_ddl([(n, "string" if t.startswith("decimal") else t) for n, t in PAYMENT_EVENTS_SCHEMA]),
    ).withColumn("installment_amount", F.col("installment_amount").cast("decimal(18,2)"))
    bins = prepare_bins(
        spark.createDataFrame(
            [("411111", "Nu MX", "debit", "classic", "visa"), ("522222", "BBVA", "credit", "gold", "visa")],
            "card_bin string, card_bank_normalized string, card_funding_type string, card_type string, card_brand string",
        )
    )
    clean = clean_events(raw)
    card = with_tiers(with_cron_flags(card_events(clean)))
    term = terminal_attempts(card)
    return clean, card, term, bins


def test_card_share(frames):
    clean, *_ = frames
    r = A.card_share(clean).collect()[0]
    assert (r.total_rows, r.card_rows) == (10, 9)


def test_cron_flags(frames):
    _, card, _, _ = frames
    rows = {r.event_id: r for r in card.collect()}
    assert {k for k, r in rows.items() if r.is_cron_broad} == {2, 3, 4, 5, 8}
    assert {k for k, r in rows.items() if r.is_cron_gateway} == {4, 5, 8}


def test_installment_outcomes(frames):
    _, _, term, _ = frames
    out = {r.installment_id: (r.attempts, r.any_approved, r.amount) for r in A.installment_outcomes(term).collect()}
    assert out[1][:2] == (3, 1)
    assert out[2][:2] == (1, 1)
    assert out[3][0:2] == (2, 0) and float(out[3][2]) == 5000.0
    assert out[4][:2] == (1, 1)


def test_headline_rates(frames):
    _, card, term, _ = frames
    r = A.attempt_approval_rate(card).collect()[0]
    assert (r.approvals, r.card_rows, r.terminal_rows) == (3, 9, 8)
    i = A.installment_approval_rate(A.installment_outcomes(term)).collect()[0]
    assert (i.collected, i.installments) == (3, 4)


def test_amount_tiers(frames):
    _, _, term, _ = frames
    out = {r.amount_tier: (r.approvals, r.attempts) for r in A.approval_by(term, ["amount_tier"]).collect()}
    assert out == {"0-200": (1, 3), "200-500": (1, 1), "2k-5k": (0, 1), "5k+": (0, 1), None: (1, 2)}


def test_bin_match(frames):
    _, card, _, bins = frames
    r = A.bin_match_rate(enrich_with_bins(card, bins)).collect()[0]
    assert (r.with_funding, r.enriched_rows) == (5, 9)


def test_approval_by_attempt(frames):
    _, _, term, _ = frames
    out = {r.attempt_n: (r.approvals, r.attempts) for r in S.approval_by_attempt(S.number_attempts(term)).collect()}
    assert out == {1: (2, 4), 2: (0, 2), 3: (1, 1)}


def test_error_recovery(frames):
    _, _, term, _ = frames
    out = {r.error_message: (r.occurrences, r.next_attempt_ar, r.recovery_rate)
           for r in S.error_recovery(S.next_attempt_outcome(term)).collect()}
    assert out["insufficient funds"] == (2, 0.0, 0.5)
    assert out["timeout"] == (1, 0.0, 0.0)
    assert out["expired_card"] == (1, None, None)
    assert out[None] == (1, None, None)


def test_switch_effect(frames):
    _, _, term, _ = frames
    out = {r.switch_group: (r.approvals, r.attempts) for r in S.processor_switch_effect(S.number_and_flag_switch(term)).collect()}
    assert out == {"Same PSP": (0, 1), "Switched PSP": (1, 2)}


def test_top_failure_reasons(frames):
    _, _, term, _ = frames
    assert [(r.error_message, r.occurrences) for r in A.top_failure_reasons(term).collect()] == [("timeout", 1)]


def test_cuts_sum_to_terminal_count_and_survive_repartition(frames):
    _, _, term, _ = frames
    for keys in (["payment_processor"], ["collection_gateway"], ["hour_bucket"]):
        cut = A.approval_by(term, keys).collect()
        assert sum(r.attempts for r in cut) == 8
        again = A.approval_by(term.repartition(5), keys).collect()
        assert sorted(map(tuple, cut), key=str) == sorted(map(tuple, again), key=str)


def test_attempt_numbers_have_no_gaps(frames):
    _, _, term, _ = frames
    by_inst: dict[int, list[int]] = {}
    for r in S.number_attempts(term).collect():
        if r.installment_id is None:
            assert r.attempt_n is None
        else:
            by_inst.setdefault(r.installment_id, []).append(r.attempt_n)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_inst.values())
