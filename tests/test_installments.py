"""Next charges, refunds and the decline audit on logs worked out by hand."""

from __future__ import annotations

import pytest
from cardpulse.plans import jobs
from tests.attempts import attempts, bins, policy

# The cheap processor wins at equal weights unless the issuer's rates say otherwise.
PROCESSORS = [("cheap", 0.01, 0.50, 0.2), ("dear", 0.03, 0.60, 0.2)]


def test_dials_are_checked_before_reading(spark):
    with pytest.raises(ValueError, match="knob"):
        jobs.plan_next_attempts(spark, "/no/such/folder", knob=1.5)
    with pytest.raises(ValueError, match="guardrail"):
        jobs.routing_backtest(spark, "/no/such/folder", guardrail=-0.1)
