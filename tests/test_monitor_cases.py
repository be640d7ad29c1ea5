"""Each monitor on a log worked out by hand: one case beyond its limit, one exactly at it."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from cardpulse.operators import monitors as M
from cardpulse.operators.approval import installment_outcomes
from cardpulse.operators.sequences import after_hard_decline
from cardpulse.plans.dashboard import dashboard, fired_alerts
from cardpulse.sources import CARD_BINS_SCHEMA, schema_ddl
from tests.attempts import attempts, bins, policy, raw_events


def many(n: int, time: str, status: str, start: int, **values) -> list[tuple]:
    """``n`` like attempts, each of an installment of its own; ids count from ``start``."""
    return [(k, k, time, status, values) for k in range(start, start + n)]


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def at(n: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, n, hour)


def test_processor_rate_alerts(spark):
    # All attempts fail, so the drop is the prior itself.
    priors = {"at-alert": 0.10, "alert": 0.11, "at-break": 0.15, "break": 0.16}
    rows = [row for k, psp in enumerate([*priors, "other"]) for row in many(2, "01 08:59", "failed", start=10 * k, payment_processor=psp)]
    found = M.processor_rate_alerts(attempts(spark, rows + [(99, 1, None, "failed")]), policy(spark, [(p, 0.0, r, 0.0) for p, r in priors.items()]))
    assert {r.psp: (r.attempts, r.alert, r.circuit_breaker) for r in found.collect()} == {
        "at-alert": (2, False, False), "alert": (2, True, False), "at-break": (2, True, False), "break": (2, True, True)
    }
    assert {r.window_start for r in found.collect()} == {at(1, 8)}


def test_issuer_rate_anomalies(spark):
    rows = many(1, "01 08:00", "complete", start=1, bin="4") + many(1, "01 23:59", "failed", start=2, bin="4")
    rows += many(2, "02 00:00", "failed", start=3, bin="4") + many(1, "02 00:00", "failed", start=9, bin="5")
    term = attempts(spark, rows).join(bins(spark, [("4", " Bank ")]).withColumnRenamed("card_bin", "bin"), "bin", "left")
    matrix = policy(spark, [("psp-a", 0, 0, 0)], [("bank", "psp-a", 0.10, False)]).matrix
    found = {r.day: (r.attempts, r.observed_rate, r.anomaly) for r in M.issuer_rate_anomalies(term, matrix).collect()}
    # Half approved is 40 points above the matrix; none approved is exactly 10 below.
    assert found == {day(1): (2, 0.5, True), day(2): (2, 0.0, False)}


def test_retries_after_hard_declines(spark):
    hard = {"error_message": " Expired card "}
    rows = [(1, 10, "01 08:00", "failed", hard), (2, 10, "02 08:00", "failed", {"error_message": "timeout"})]
    rows += [(3, 10, None, "complete"), (4, 11, "01 08:00", "failed"), (5, 11, "02 08:00", "failed", hard)]
    rows += [(6, None, "01 08:00", "failed", hard), (7, None, "02 08:00", "failed", hard), (8, 12, None, "failed", hard), (8, 12, None, "failed", hard)]
    found = after_hard_decline(attempts(spark, rows))
    assert sorted((r.event_id, r.error_message) for r in found.collect()) == [(2, "timeout"), (8, "expired card")]
    # Errors are judged before the rows are shuffled, so messages need not be.
    plan = found.select("event_date")._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("Window [", 1)
    assert "expired card" in before and "expired card" not in after


def test_volume_share_alerts(spark):
    rows = many(9, "01 08:00", "failed", start=1, payment_processor="a") + many(1, "01 08:30", "complete", start=20, payment_processor="b")
    rows += many(10, "01 09:00", "failed", start=30, payment_processor="a") + many(5, "01 09:00", "failed", start=50, payment_processor="x")
    found = M.volume_share_alerts(attempts(spark, rows), policy(spark, [("a", 0, 0, 0), ("b", 0, 0, 0)])).collect()
    flags = {(r.window_start.hour, r.psp): (r.attempts, r.over_90, r.zero_traffic, r.below_floor) for r in found}
    assert flags == {
        (8, "a"): (9, False, False, False), (8, "b"): (1, False, False, False),
        (9, "a"): (10, True, False, False), (9, "b"): (0, False, True, True),
    }


def test_hard_decline_surge(spark):
    hard = {"error_message": "Fraud risk detected!"}
    rows = many(3, "01 08:00", "failed", start=1, **hard) + many(7, "01 08:00", "failed", start=10)
    rows += many(1, "01 09:00", "failed", start=20, **hard) + many(2, "01 09:00", "complete", start=30)
    found = [(r.window_start.hour, r.attempts, r.hard_declines, r.alert) for r in M.hard_decline_surge(attempts(spark, rows)).collect()]
    assert found == [(8, 10, 3, False), (9, 3, 1, True)]


def test_retry_waste(spark):
    lost = {"error_message": "the card was reported as lost"}
    rows = [(1, 1, "01 08:00", "failed", lost), (2, 1, "02 08:00", "failed", lost), (3, 1, "02 09:00", "complete"), (4, 1, "03 08:00", "failed")]
    rows += [(5, 2, "01 08:00", "failed", {"error_message": "timeout"}), (6, 2, "02 08:00", "complete"), (7, None, "02 08:00", "failed", lost)]
    assert [tuple(r) for r in M.retry_waste(attempts(spark, rows)).collect()] == [(day(2), 2, 1)]


def test_retry_waste_cost(spark):
    lost = {"error_message": "the card was reported as lost"}
    # A copy of the declined attempt is no retry, and a copy of the retry no second charge.
    rows = [(1, 1, "01 08:00", "failed", lost)] * 2 + [(2, 1, "02 08:00", "complete", {"installment_amount": "40"})] * 2
    rows += [(3, 2, "01 08:00", "failed", lost), (4, 2, None, "failed", {"payment_processor": None}), (5, 3, "01 08:00", "failed", lost)]
    rows += [(6, 3, "02 08:00", "failed", {"installment_amount": None})]
    found = [tuple(r) for r in M.retry_waste_cost(attempts(spark, rows), policy(spark, [("psp-a", 0.25, 0, 0)])).collect()]
    assert found == [(day(2), "psp-a", 2, 10.0, 40, -30.0), (None, None, 1, 0.0, 0, 0.0)]


def test_cron_collection_trend(spark):
    cron = {"collection_gateway": "cron"}
    rows = [(1, 1, "01 08:00", "failed", cron), (2, 1, "01 09:00", "complete", cron), (3, 2, "01 08:00", "complete", cron)]
    rows += [(4, 3, "08 08:00", "failed", cron), (5, 4, "08 08:00", "complete", cron), (6, 5, "09 08:00", "failed", cron)]
    rows += [(7, 6, "09 08:00", "complete"), (8, None, "09 08:00", "complete", cron)]
    found = [tuple(r) for r in M.cron_collection_trend(attempts(spark, rows)).collect()]
    # The first day is seven days before the eighth, and no longer counts for the ninth.
    assert found == [(day(1), 2, 2, 1.0, None, None), (day(8), 2, 1, 0.5, 1.0, 50.0), (day(9), 1, 0, 0.0, 0.5, 50.0)]


def test_retry_depth_distribution(spark):
    rows = [(1, 1, "01 08:00", "complete"), (2, 2, "01 08:00", "failed")]
    rows += [(3, 3, "01 08:00", "failed"), (4, 3, "01 09:00", "failed"), (5, 3, "01 10:00", "complete")]
    found = [tuple(r) for r in M.retry_depth_distribution(installment_outcomes(attempts(spark, rows))).collect()]
    assert found == [(1, 2, 3, 1), (2, 0, 1, 0), (3, 1, 1, 1)]


def test_unknown_issuer_rate(spark):
    cards = [None, "4", "5", "6"]
    term = attempts(spark, [(k, k, "01 08:00", "failed", {"bin": b}) for k, b in enumerate(cards)])
    found = M.unknown_issuer_rate(term, bins(spark, [("4", "x"), ("4", None), ("5", None)])).collect()
    assert [tuple(r) for r in found] == [(day(1), 4, 1, 1, 3, 0.75)]


def test_delta_margin(spark):
    # Ids divisible by ten are the control arm; the fee is a fifth.
    rows = [(1, 1, "01 08:00", "complete"), (2, 1, "01 08:00", "failed"), (10, 2, "01 08:00", "complete", {"installment_amount": "50"})]
    rows += [(20, 3, "02 08:00", "complete"), (21, 3, "02 08:00", "failed")]
    found = {r.window_start: tuple(r)[1:] for r in M.delta_margin(attempts(spark, rows), policy(spark, [("psp-a", 0.2, 0, 0)])).collect()}
    assert len(found) == 8
    # A difference of exactly nothing is no alert.
    assert found[at(1, 5)] == found[at(1, 8)] == (2, 1, 80.0, 40.0, 0.0, False)
    assert found[at(2, 8)] == (1, 1, 0.0, 80.0, -80.0, True)


def test_channel_switch_candidates(spark):
    agent = {"collection_gateway": "Admin-Dashboard-NextPayment"}
    rows = [(1, 1, "01 08:00", "failed", agent), (2, 1, "01 09:00", "failed"), (3, 1, "01 10:00", "failed", agent), (4, 1, "01 11:00", "failed", agent)]
    rows += [(5, 2, "01 08:00", "failed", agent), (6, 2, "01 09:00", "complete", agent)]
    assert [tuple(r) for r in M.channel_switch_candidates(attempts(spark, rows)).collect()] == [(1, 3, at(1, 10))]


def test_data_quality_profile(spark):
    rows = [
        (1, 1, "01 08:00", "complete", {"payment_type": "Installment", "error_message": "EXPIRED CARD"}),
        (2, 1, "01 08:00", "failed", {"payment_type": " ", "error_message": "expired card ", "payment_processor": "psp-b", "bin": "4"}),
        (3, 1, None, "failed", {"payment_type": "installment", "payment_processor": None}),
        (4, 1, "77 08:00", "pending", {"payment_type": None}),
    ]
    table = [("4.0", "Bank A", "debit"), ("4", "bank b", "Debit"), ("5", "Same", " "), (" 5", "same ", "credit "), ("6", None, None), ("6", "x", None)]
    listed = spark.createDataFrame([(b, i, f, None, None) for b, i, f in table], schema_ddl(CARD_BINS_SCHEMA))
    found = {(r.check, r.subject): r.n for r in M.data_quality_profile(raw_events(spark, rows), listed).collect()}
    assert found == {
        ("card_bins", "conflicting_issuer"): 1, ("card_bins", "funding_not_normalized"): 2,
        ("error_spellings", "expired"): 2, ("missing_bin", "psp-a"): 2, ("missing_bin", "null"): 1,
        ("payment_type", "blank"): 2, ("payment_type", "not_normalized"): 1,
        ("perfect_cell", "psp-a|false"): 1, ("time_precision", "null"): 1,
        ("time_precision", "seconds"): 2, ("time_precision", "unparseable"): 1,
    }


@pytest.fixture(scope="module")
def review(spark):
    lost = {"error_message": "the card was reported as lost", "bin": "4"}
    ids = itertools.count(1)
    rows = [(next(ids), 1, "01 08:00", "failed", lost), (next(ids), 1, "01 09:00", "complete", {"payment_processor": "psp-c", "bin": "4"})]
    rows += [(next(ids), 2, "01 08:00", "failed"), (next(ids), None, "02 08:00", "complete"), (next(ids), 3, None, "failed")]
    term = attempts(spark, rows)
    enriched = term.join(bins(spark, [("4", "Bank")]).withColumnRenamed("card_bin", "bin"), "bin", "left")
    terms = policy(spark, [("psp-a", 0.0, 0.5, 0.0), ("psp-c", 0.0, 0.5, 0.0)], [("bank", "psp-a", 0.5, False)])
    alerts = fired_alerts(term, enriched, terms.matrix, terms)
    return {r.day: tuple(r)[1:] for r in dashboard(term, alerts).collect()}, alerts.collect()


def test_dashboard_counts_its_alerts(review):
    days, alerts = review
    found = sorted((str(a.day), a.kind, a.subject, a.window_start and a.window_start.hour, a.value) for a in alerts)
    assert found == [
        ("2026-03-01", "hard_decline_surge", "all", 8, 0.5),
        ("2026-03-01", "issuer_anomaly", "bank|psp-a", None, -50.0),
        ("2026-03-01", "over_90", "psp-a", 8, 1.0),
        ("2026-03-01", "over_90", "psp-c", 9, 1.0),
        ("2026-03-01", "rate_drop", "psp-a", 8, 50.0),
        ("2026-03-02", "over_90", "psp-a", 8, 1.0),
    ]
    assert days == {day(1): (3, 2, 1, 0.5, 1, 1 / 3, 1, None, 1, 1, 2, 1), day(2): (1, 0, 0, None, 0, 0.0, 0, None, 0, 0, 1, 0)}
