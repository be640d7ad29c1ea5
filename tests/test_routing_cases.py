"""Hand-derived routing cases: demo inputs, walkthroughs and edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardpulse.operators.routing import Policy, ProcessorTerms, policy_sweep, route_transactions

# Default processor terms: fee, prior rate, tie order, cron order, traffic share.
PROCESSORS = (
    ProcessorTerms("psp-c", 0.0155, 0.734, 1, 1, 0.50),
    ProcessorTerms("psp-o", 0.0158, 0.498, 2, 2, 0.25),
    ProcessorTerms("psp-e", 0.0168, 0.558, 3, 4, 0.15),
    ProcessorTerms("psp-d", 0.0169, 0.330, 4, 3, 0.10),
)

# Issuer rates on psp-c and psp-e; the last two issuers are low-approval.
MATRIX = [
    ("nu mx", 0.812, 0.158, False),
    ("bancoppel", 0.809, 0.600, False),
    ("bbva", 0.517, 0.422, False),
    ("banco mercantil del norte", 0.607, 0.685, False),
    ("openbank", 0.790, 0.000, False),
    ("bradescard", 0.003, 0.261, True),
    ("liverpool", 0.099, 0.194, True),
]

# (case, amount, issuer, gateway, attempt, error, knob, guardrail,
#  psp, fallbacks, max_attempts, expected_ar, fee_if_approved, stop_reason)
CASES = [
    ("G1", 1450, "Nu MX", "checkout", 1, None, 1.0, 0.1, "psp-c", ["psp-o", "psp-d", "psp-e"], 5, 0.812, 22.475, None),
    ("G2", 380, "Bancoppel", "cron", 2, None, 0.5, 0.1, "psp-c", ["psp-o", "psp-d", "psp-e"], 3, 0.809, 5.89, None),
    ("G3", 620, "BBVA", "user-dashboard-nextpayment", 3, "The card doesn't have sufficient funds", 0.5, 0.1,
     "none", [], 3, 0.0, 0.0, "hard decline: the card doesn't have sufficient funds"),
    ("G4", 870, "Banco Mercantil del Norte", "nextpayment", 1, None, 1.0, 0.1, "psp-e", ["psp-c", "psp-o", "psp-d"], 5, 0.685, 14.616, None),
    ("G5", 870, "Banco Mercantil del Norte", "nextpayment", 1, None, 0.0, 0.1, "psp-c", ["psp-o", "psp-e", "psp-d"], 5, 0.607, 13.485, None),
    ("G6", 850, "Nu Mx", "nextpayment", 2, "The card doesn't have sufficient funds", 0.0, 0.1,
     "none", [], 2, 0.0, 0.0, "hard decline: the card doesn't have sufficient funds"),
    ("G7", 850, None, "cron", 4, None, 0.0, 0.1, "none", [], 3, None, 0.0, "retry cap reached (attempt 4/3)"),
    ("G8", 1450, "Nu MX", "nextpayment", 1, None, 0.5, 0.1, "psp-c", ["psp-o", "psp-d", "psp-e"], 5, 0.812, 22.475, None),
    ("E1", 1000, "Bradescard", "checkout", 1, None, 0.5, 0.1, "psp-o", ["psp-c", "psp-e", "psp-d"], 2, None, 15.8, None),
    ("E2", 1000, "BBVA", "checkout", 5, None, 0.5, 0.1, "none", [], 5, None, 0.0, "retry cap reached (attempt 5/5)"),
    ("E3", 1000, "Liverpool", "cron", 2, None, 0.5, 0.1, "none", [], 2, None, 0.0, "retry cap reached (attempt 2/2)"),
    ("E4", 1000, "New Bank", "checkout", 1, None, 1.0, 0.1, "psp-c", ["psp-e", "psp-o", "psp-d"], 5, None, 15.5, None),
    ("E5", 1000, None, "checkout", 1, None, 0.5, 0.5, "psp-c", ["psp-o", "psp-e", "psp-d"], 5, None, 15.5, None),
    ("E6", 1000, None, "checkout", 1, None, 0.5, 0.6, "psp-o", ["psp-o", "psp-e", "psp-d"], 5, None, 15.8, None),
    ("E7", 1000, None, "cron", 1, None, 0.5, 0.6, "psp-o", ["psp-d", "psp-e"], 3, None, 15.8, None),
    ("E8", 1000, None, "auto-batch", 3, None, 0.5, 0.1, "psp-c", ["psp-o", "psp-e", "psp-d"], 5, None, 15.5, None),
    ("E9", 1000, None, "checkout", 2, "stolen card", 0.5, 0.1, "psp-c", ["psp-o", "psp-e", "psp-d"], 5, None, 15.5, None),
    ("E10", 1000, "Banco Mercantil del Norte", "CRON", 1, None, 1.0, 0.1, "psp-c", ["psp-o", "psp-d", "psp-e"], 3, 0.607, 15.5, None),
    ("E11", 1000, "Openbank", None, 1, None, 1.0, 0.1, "psp-c", ["psp-o", "psp-d", "psp-e"], 5, 0.79, 15.5, None),
]


@pytest.fixture(scope="module")
def matrix(spark):
    rows = []
    for issuer, c, e, low in MATRIX:
        rows += [(issuer, "psp-c", c, low), (issuer, "psp-e", e, low)]
    return spark.createDataFrame(rows, "issuer string, psp string, rate double, low_approval boolean")


def _tx(spark, cases):
    rows = [
        (i, Decimal(str(c[1])), c[2], None, c[3], None, c[5], c[4])
        for i, c in enumerate(cases)
    ]
    return spark.createDataFrame(
        rows,
        "tx_id bigint, amount decimal(18,2), issuer string, funding_type string, gateway string, "
        "is_cron boolean, error_message string, attempt_number int",
    )


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_routing_case(spark, matrix, case):
    (_, amount, _, _, _, _, knob, guard, psp, fallbacks, max_attempts, ar, fee, stop) = case
    policy = Policy(PROCESSORS, matrix, knob, guard)
    row = route_transactions(_tx(spark, [case]), policy).collect()[0]
    assert row.recommended_psp == psp
    assert list(row.fallback_psps) == fallbacks
    assert row.retry == (psp != "none")
    assert row.retry_on_psp == (None if psp == "none" else (fallbacks[0] if fallbacks else psp))
    assert row.max_attempts == max_attempts
    assert row.stop_reason == stop
    if ar is None:
        assert row.expected_ar is None
    else:
        assert row.expected_ar == pytest.approx(ar)
    assert amount * row.expected_cost_pct == pytest.approx(fee)


def test_knob_outside_unit_interval_is_rejected(matrix):
    with pytest.raises(ValueError):
        Policy(PROCESSORS, matrix, 1.5, 0.1)
    with pytest.raises(ValueError):
        Policy(PROCESSORS, matrix, 0.5, -0.1)


def test_knob_zero_picks_cheapest_unless_cron(spark, matrix):
    policy = Policy(PROCESSORS, matrix, 0.0, 0.1)
    rows = route_transactions(_tx(spark, CASES), policy).collect()
    for r, c in zip(sorted(rows, key=lambda r: r.tx_id), CASES):
        if r.recommended_psp != "none":
            assert r.recommended_psp == "psp-c"


def test_hard_decline_always_stops(spark, matrix):
    cases = [c for c in CASES if c[5] and "funds" in c[5].lower()]
    for knob in (0.0, 0.5, 1.0):
        rows = route_transactions(_tx(spark, cases), Policy(PROCESSORS, matrix, knob, 0.1)).collect()
        assert all(r.recommended_psp == "none" and r.notes == ["hard_decline"] for r in rows)


def test_policy_sweep_equals_routing_each_scenario(spark, matrix):
    tx = _tx(spark, CASES)
    scenarios = spark.createDataFrame(
        [
            (1, "grid", 0.0, 0.0, None, None, None),
            (2, "grid", 1.0, 0.3, None, None, None),
            (3, "grid", 0.5, 0.6, None, None, None),
            (4, "fee_change", 0.5, 0.1, "psp-c", 0.002, None),
            (5, "outage", 0.5, 0.1, None, None, "psp-c"),
            (6, "outage", 1.0, 0.1, None, None, "psp-o"),
        ],
        "scenario_id int, scenario_kind string, knob double, guardrail double, fee_psp string, "
        "fee_delta double, outage_psp string",
    )
    base = Policy(PROCESSORS, matrix)
    swept = {(r.scenario_id, r.recommended_psp): r for r in policy_sweep(tx, base, scenarios).collect()}
    for s in scenarios.collect():
        procs = []
        for p in PROCESSORS:
            if s.scenario_kind == "outage" and p.psp == s.outage_psp:
                continue
            fee = p.fee + (s.fee_delta if s.scenario_kind == "fee_change" and p.psp == s.fee_psp else 0.0)
            procs.append(ProcessorTerms(p.psp, fee, p.prior_rate, p.tie_order, p.cron_order, p.traffic_share))
        decisions = route_transactions(tx, Policy(tuple(procs), matrix, s.knob, s.guardrail)).join(
            tx.select("tx_id", "amount"), "tx_id"
        )
        expected: dict[str, list] = {}
        for d in decisions.collect():
            e = expected.setdefault(d.recommended_psp, [0, Decimal(0), 0.0])
            e[0] += 1
            e[1] += d.amount
            e[2] += float(d.amount) * d.expected_cost_pct
        got = {psp: r for (sid, psp), r in swept.items() if sid == s.scenario_id}
        assert set(got) == set(expected)
        for psp, (n, amount, fee) in expected.items():
            assert got[psp].transactions == n
            assert got[psp].total_amount == amount
            assert got[psp].fee_if_approved == pytest.approx(fee)
