"""Routing with the learned policy equals routing with a policy built by hand
from the learned table, and the given-policy rows equal plain routing."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardpulse.operators.learning import processor_priors
from cardpulse.operators.routing import Policy, ProcessorTerms, route_transactions
from cardpulse.plans import jobs
from cardpulse.plans.data import PaymentData
from tests.conftest import data_dir


def _totals(decisions, amounts):
    out: dict[str, list] = {}
    for r in decisions:
        t = out.setdefault(r.recommended_psp, [0, Decimal(0), 0.0])
        t[0] += 1
        t[1] += amounts[r.tx_id]
        t[2] += float(amounts[r.tx_id]) * r.expected_cost_pct
    return out


def test_learned_and_given_routing_totals(spark):
    path = data_dir("sf0.01")
    d = PaymentData(spark, path)
    got = {(r.policy, r.recommended_psp): r for r in jobs.route_with_learned_policy(spark, path, 1000).collect()}
    amounts = {r.tx_id: r.amount for r in d.transactions.select("tx_id", "amount").collect()}

    given = _totals(route_transactions(d.transactions, d.policy()).collect(), amounts)

    learned_rows = jobs.learn_policy(d.enriched_term, d.term, 1000).collect()
    priors = {r.psp: r for r in processor_priors(d.term).collect()}
    lows = {r.issuer.strip().lower() for r in d.issuer_matrix.collect() if r.low_approval}
    procs = tuple(
        ProcessorTerms(p.psp, p.fee, round(priors[p.psp].prior_rate, 3), p.tie_order, p.cron_order,
                       round(priors[p.psp].traffic_share, 3))
        for p in d.policy().processors
    )
    matrix = spark.createDataFrame(
        [(r.issuer, r.psp, r.rate, r.issuer in lows) for r in learned_rows],
        "issuer string, psp string, rate double, low_approval boolean",
    )
    learned = _totals(route_transactions(d.transactions, Policy(procs, matrix)).collect(), amounts)

    for name, expected in (("given", given), ("learned", learned)):
        rows = {psp: r for (policy, psp), r in got.items() if policy == name}
        assert set(rows) == set(expected)
        for psp, (n, amount, fee) in expected.items():
            assert rows[psp].transactions == n
            assert rows[psp].total_amount == amount
            assert rows[psp].fee_if_approved == pytest.approx(fee)
