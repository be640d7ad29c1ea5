"""Routing over whole tables.

Each transaction is routed independently, so a decision is a projection of
its row: normalize -> hard-decline gate -> retry-cap gate -> score and rank
the processors -> volume guardrail -> cron preference -> expected outcome.

The plan never shuffles the transaction table. The per-issuer approval
rates are folded into one map per issuer and joined by broadcast (the matrix
is a size-checked dimension); the processor terms are a small array literal
that every row scores with Catalyst's higher-order array functions, which
stay in the JVM. A hot issuer therefore costs nothing extra.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import HARD_DECLINE_PATTERNS, is_hard_decline, ratio, transaction_is_cron
from cardpulse.functions.text import clean_text
from cardpulse.operators.prepare import lookup_join

# Largest issuer matrix broadcast to the transactions.
MATRIX_BROADCAST_ROW_LIMIT = 2_000_000

DEFAULT_KNOB = 0.5
DEFAULT_GUARDRAIL = 0.10

# Attempt caps: low-approval issuers, cron traffic, everything else.
LOW_ISSUER_CAP = 2
CRON_CAP = 3
DEFAULT_CAP = 5

# Small constant in the cost-score denominator, so equal fees do not divide by 0.
COST_EPSILON = 1e-9

GATES = ["hard_decline", "retry_cap", "channel", "issuer_lookup", "scoring", "final"]

CANDIDATE_TYPE = (
    "array<struct<psp:string,fee:double,prior_rate:double,tie_order:int,cron_order:int,traffic_share:double>>"
)


@dataclass(frozen=True)
class ProcessorTerms:
    psp: str
    fee: float
    prior_rate: float
    tie_order: int
    cron_order: int
    traffic_share: float


def check_dials(knob: float, guardrail: float) -> None:
    """Reject dials outside [0, 1] before any data is read."""
    if knob is None or not 0.0 <= float(knob) <= 1.0:
        raise ValueError(f"knob must be between 0.0 and 1.0, got {knob!r}")
    if guardrail is None or not 0.0 <= float(guardrail) <= 1.0:
        raise ValueError(f"guardrail must be between 0.0 and 1.0, got {guardrail!r}")


@dataclass
class Policy:
    """Processor terms, issuer rates and dials; all replaceable data."""

    processors: tuple[ProcessorTerms, ...]
    matrix: DataFrame
    knob: float = DEFAULT_KNOB
    guardrail: float = DEFAULT_GUARDRAIL
    hard_decline_patterns: list[str] = field(default_factory=lambda: list(HARD_DECLINE_PATTERNS))

    def __post_init__(self) -> None:
        check_dials(self.knob, self.guardrail)
        if not self.processors:
            raise ValueError("a policy needs at least one processor")

    @classmethod
    def from_tables(
        cls,
        processor_policy: DataFrame,
        issuer_matrix: DataFrame,
        knob: float = DEFAULT_KNOB,
        guardrail: float = DEFAULT_GUARDRAIL,
        hard_decline_patterns: Sequence[str] | None = None,
    ) -> "Policy":
        check_dials(knob, guardrail)
        # A setting, one row per processor; it does not grow with the traffic.
        rows = processor_policy.collect()
        procs = tuple(
            ProcessorTerms(
                psp=r["psp"],
                fee=float(r["fee"]),
                prior_rate=float(r["prior_rate"]),
                tie_order=int(r["tie_order"]),
                cron_order=int(r["cron_order"]),
                traffic_share=float(r["traffic_share"] or 0.0),
            )
            for r in sorted(rows, key=lambda r: (r["tie_order"], r["psp"]))
        )
        patterns = list(HARD_DECLINE_PATTERNS if hard_decline_patterns is None else hard_decline_patterns)
        return cls(procs, issuer_matrix, knob, guardrail, patterns)

    def with_dials(self, knob: float | None = None, guardrail: float | None = None) -> "Policy":
        return Policy(
            self.processors,
            self.matrix,
            self.knob if knob is None else knob,
            self.guardrail if guardrail is None else guardrail,
            list(self.hard_decline_patterns),
        )

    def candidates(self) -> Column:
        """The processor terms as an array literal of structs."""
        return F.array(
            *[
                F.struct(
                    F.lit(p.psp).alias("psp"),
                    F.lit(p.fee).cast("double").alias("fee"),
                    F.lit(p.prior_rate).cast("double").alias("prior_rate"),
                    F.lit(p.tie_order).cast("int").alias("tie_order"),
                    F.lit(p.cron_order).cast("int").alias("cron_order"),
                    F.lit(p.traffic_share).cast("double").alias("traffic_share"),
                )
                for p in self.processors
            ]
        ).cast(CANDIDATE_TYPE)

    def psps(self) -> list[str]:
        return [p.psp for p in self.processors]

    def terms_table(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(p.psp, p.fee, p.prior_rate, p.tie_order, p.cron_order, p.traffic_share) for p in self.processors],
            "psp string, fee double, prior_rate double, tie_order int, cron_order int, traffic_share double",
        )


def fold_matrix(matrix: DataFrame) -> DataFrame:
    """One row per normalized issuer: its rate map and low-approval flag."""
    cells = matrix.select(
        clean_text("issuer").alias("issuer_key"), "psp", "rate", "low_approval"
    ).where(F.col("issuer_key").isNotNull() & F.col("psp").isNotNull()).distinct()
    return cells.groupBy("issuer_key").agg(
        F.map_from_entries(F.collect_list(F.struct("psp", "rate"))).alias("_rates"),
        F.coalesce(F.bool_or("low_approval"), F.lit(False)).alias("_low"),
    )


def normalize_transactions(tx: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim and lower-case issuer and error, fill defaults, derive cron.

    ``keep`` names further columns to carry along unchanged.
    """
    return tx.select(
        "tx_id",
        "amount",
        clean_text("issuer").alias("issuer"),
        "funding_type",
        "gateway",
        transaction_is_cron(F.col("is_cron"), F.col("gateway")).alias("is_cron"),
        clean_text("error_message").alias("error_message"),
        F.coalesce(F.col("attempt_number"), F.lit(1)).cast("int").alias("attempt_number"),
        *keep,
    )


def attach_issuer_terms(norm: DataFrame, policy: Policy, issuer_col: str = "issuer") -> DataFrame:
    """Join each transaction to its issuer's rates, broadcasting the matrix."""
    folded = fold_matrix(policy.matrix)
    joined = lookup_join(norm, folded, issuer_col, "issuer_key", row_limit=MATRIX_BROADCAST_ROW_LIMIT)
    return joined.withColumns(
        {"_in_matrix": F.col("issuer_key").isNotNull(), "_low": F.coalesce(F.col("_low"), F.lit(False))}
    ).drop("issuer_key")


def cap_expr(low: Column, is_cron: Column) -> Column:
    return F.when(low, F.lit(LOW_ISSUER_CAP)).when(is_cron, F.lit(CRON_CAP)).otherwise(F.lit(DEFAULT_CAP))


def _psps(structs: Column) -> Column:
    return F.transform(structs, lambda s: s["psp"])


def route_columns(
    df: DataFrame,
    candidates: Column,
    knob: Column,
    guardrail: Column,
    patterns: Sequence[str] = HARD_DECLINE_PATTERNS,
) -> DataFrame:
    """Add every routing step as columns, for rows carrying issuer terms.

    Expects normalized transaction columns plus ``_rates`` and ``_low``;
    precomputed ``is_hard_decline`` and ``is_capped`` columns are kept.
    ``candidates``, ``knob`` and ``guardrail`` may be literals or per-row
    columns, which lets one plan route many policy scenarios at once.
    """
    rates = F.col("_rates")
    fees = F.transform(candidates, lambda c: c["fee"])
    min_fee = F.array_min(fees)
    max_fee = F.array_max(fees)

    def score(c: Column) -> Column:
        cost = F.lit(1.0) - (c["fee"] - min_fee) / (max_fee - min_fee + F.lit(COST_EPSILON))
        ar = F.coalesce(F.try_element_at(rates, c["psp"]), c["prior_rate"])
        blended = (F.lit(1.0) - knob) * cost + knob * ar
        return F.struct(
            (-blended).alias("neg_score"),
            c["tie_order"].alias("tie_order"),
            c["psp"].alias("psp"),
            c["fee"].alias("fee"),
            c["cron_order"].alias("cron_order"),
            c["traffic_share"].alias("traffic_share"),
            cost.alias("cost_score"),
            ar.alias("ar_score"),
            blended.alias("score"),
        )

    steps = {
        "cap": cap_expr(F.col("_low"), F.col("is_cron")),
        "_ranked": F.sort_array(F.transform(candidates, score)),
    }
    if "is_hard_decline" not in df.columns:
        steps["is_hard_decline"] = is_hard_decline(F.col("error_message"), list(patterns))
    out = df.withColumns(steps)
    ranked = F.col("_ranked")
    if "is_capped" not in df.columns:
        out = out.withColumn("is_capped", F.col("attempt_number") >= F.col("cap"))
    out = out.withColumns(
        {
            "rank_primary": ranked[0]["psp"],
            "rank_fallbacks": _psps(F.slice(ranked, 2, F.greatest(F.size(ranked) - 1, F.lit(0)))),
        }
    )
    share = F.coalesce(F.get(ranked, 0)["traffic_share"], F.lit(0.0))
    fired = (share > F.lit(1.0) - guardrail) & (F.size(F.col("rank_fallbacks")) > 0)
    out = out.withColumn("guardrail_fired", fired)
    out = out.withColumn(
        "guard_primary", F.when(fired, F.get(F.col("rank_fallbacks"), 0)).otherwise(F.col("rank_primary"))
    )
    kept = F.filter(
        ranked,
        lambda r: (r["psp"] == F.col("guard_primary")) | F.array_contains(F.col("rank_fallbacks"), r["psp"]),
    )
    by_cron = F.sort_array(
        F.transform(kept, lambda r: F.struct(r["cron_order"].alias("o"), r["tie_order"].alias("t"), r["psp"].alias("psp")))
    )
    cron_rows = F.col("is_cron")
    out = out.withColumns(
        {
            "final_primary": F.when(cron_rows, by_cron[0]["psp"]).otherwise(F.col("guard_primary")),
            "final_fallbacks": F.when(
                cron_rows, _psps(F.slice(by_cron, 2, F.greatest(F.size(by_cron) - 1, F.lit(0))))
            ).otherwise(F.col("rank_fallbacks")),
        }
    )
    hard = F.col("is_hard_decline")
    capped = ~hard & F.col("is_capped")
    routed = ~hard & ~F.col("is_capped")
    chosen_fee = F.get(F.filter(ranked, lambda r: r["psp"] == F.col("final_primary")), 0)["fee"]
    empty = F.array().cast("array<string>")
    return out.withColumns(
        {
            "recommended_psp": F.when(routed, F.col("final_primary")).otherwise(F.lit("none")),
            "fallback_psps": F.when(routed, F.col("final_fallbacks")).otherwise(empty),
            "retry": routed,
            "retry_on_psp": F.when(
                routed, F.coalesce(F.get(F.col("final_fallbacks"), 0), F.col("final_primary"))
            ),
            "max_attempts": F.when(hard, F.col("attempt_number")).otherwise(F.col("cap")).cast("int"),
            "stop_reason": F.when(hard, F.concat(F.lit("hard decline: "), F.col("error_message"))).when(
                capped,
                F.format_string("retry cap reached (attempt %d/%d)", F.col("attempt_number"), F.col("cap")),
            ),
            "expected_cost_pct": F.when(routed, chosen_fee).otherwise(F.lit(0.0)).cast("double"),
            "expected_ar": F.when(hard, F.lit(0.0))
            .when(capped, F.lit(None).cast("double"))
            .otherwise(F.try_element_at(rates, F.col("final_primary")))
            .cast("double"),
            "notes": F.when(hard, F.array(F.lit("hard_decline")))
            .when(capped, empty)
            .otherwise(
                F.array_compact(
                    F.array(F.when(cron_rows, F.lit("cron")), F.when(F.col("_low"), F.lit("low_issuer")))
                )
            ),
            "stop_kind": F.when(hard, F.lit("hard")).when(capped, F.lit("cap")),
        }
    )


DECISION_COLUMNS = [
    "tx_id",
    "recommended_psp",
    "fallback_psps",
    "retry",
    "retry_on_psp",
    "max_attempts",
    "stop_reason",
    "expected_cost_pct",
    "expected_ar",
    "notes",
]


def routed_frame(tx: DataFrame, policy: Policy, keep: Sequence[str] = ()) -> DataFrame:
    """Normalized transactions with every routing step as columns."""
    norm = attach_issuer_terms(normalize_transactions(tx, keep), policy)
    return route_columns(
        norm, policy.candidates(), F.lit(float(policy.knob)), F.lit(float(policy.guardrail)), policy.hard_decline_patterns
    )


def route_transactions(tx: DataFrame, policy: Policy) -> DataFrame:
    """The full decision per transaction."""
    return routed_frame(tx, policy).select(*DECISION_COLUMNS)


def flag_hard_declines(tx: DataFrame, patterns: Sequence[str] = HARD_DECLINE_PATTERNS) -> DataFrame:
    norm = normalize_transactions(tx)
    return norm.select("tx_id", "error_message", is_hard_decline(F.col("error_message"), list(patterns)).alias("is_hard_decline"))


def apply_retry_caps(tx: DataFrame, policy: Policy) -> DataFrame:
    norm = attach_issuer_terms(normalize_transactions(tx), policy)
    cap = cap_expr(F.col("_low"), F.col("is_cron"))
    return norm.select("tx_id", "attempt_number", cap.alias("cap")).withColumn(
        "is_capped", F.col("attempt_number") >= F.col("cap")
    )


def quote_fees(tx: DataFrame, policy: Policy) -> DataFrame:
    """Per transaction and processor: fee in money and normalized cost score."""
    cands = policy.candidates()
    fees = F.transform(cands, lambda c: c["fee"])
    min_fee, max_fee = F.array_min(fees), F.array_max(fees)
    quotes = F.transform(
        cands,
        lambda c: F.struct(
            c["psp"].alias("psp"),
            c["fee"].alias("fee_rate"),
            (F.lit(1.0) - (c["fee"] - min_fee) / (max_fee - min_fee + F.lit(COST_EPSILON))).alias("cost_score"),
        ),
    )
    out = tx.select("tx_id", "amount", F.inline(quotes))
    return out.select(
        "tx_id", "psp", "fee_rate", (F.col("amount").cast("double") * F.col("fee_rate")).alias("fee_amount"), "cost_score"
    )


def score_candidates(tx: DataFrame, policy: Policy) -> DataFrame:
    """Per transaction and processor: blended score, marking the chosen one."""
    routed = routed_frame(tx, policy)
    out = routed.select("tx_id", "recommended_psp", F.inline(F.col("_ranked")))
    return out.select(
        "tx_id", "psp", "ar_score", "score", (F.col("psp") == F.col("recommended_psp")).alias("is_selected")
    )


def rank_processors(tx: DataFrame, policy: Policy) -> DataFrame:
    routed = routed_frame(tx, policy)
    return routed.select("tx_id", F.col("rank_primary").alias("primary_psp"), F.col("rank_fallbacks").alias("fallback_psps"))


def apply_guardrail(tx: DataFrame, policy: Policy) -> DataFrame:
    routed = routed_frame(tx, policy)
    return routed.select(
        "tx_id",
        F.col("guard_primary").alias("primary_psp"),
        F.col("rank_fallbacks").alias("fallback_psps"),
        "guardrail_fired",
    )


def apply_cron_order(tx: DataFrame, policy: Policy) -> DataFrame:
    routed = routed_frame(tx, policy)
    return routed.select(
        "tx_id", F.col("final_primary").alias("primary_psp"), F.col("final_fallbacks").alias("fallback_psps")
    )


def expected_outcome(tx: DataFrame, policy: Policy) -> DataFrame:
    routed = routed_frame(tx, policy)
    return routed.select(
        "tx_id",
        "recommended_psp",
        "expected_cost_pct",
        (F.col("amount").cast("double") * F.col("expected_cost_pct")).alias("fee_if_approved"),
        "expected_ar",
    )


def gate_trace(tx: DataFrame, policy: Policy) -> DataFrame:
    """Six gate states per transaction: passed, modified, skipped or blocked."""
    routed = routed_frame(tx, policy)
    hard = F.col("is_hard_decline")
    capped = ~hard & F.col("is_capped")
    stopped = hard | capped

    def state(gate: str) -> Column:
        if gate == "hard_decline":
            return F.when(hard, "blocked").otherwise("passed")
        if gate == "retry_cap":
            return F.when(hard, "skipped").when(capped, "blocked").otherwise("passed")
        if gate == "channel":
            return F.when(stopped, "skipped").when(F.col("is_cron"), "modified").otherwise("passed")
        if gate == "issuer_lookup":
            return F.when(stopped, "skipped").when(F.col("_in_matrix"), "passed").otherwise("modified")
        if gate == "scoring":
            return F.when(stopped, "skipped").otherwise("passed")
        return F.when(stopped, "blocked").otherwise("passed")

    gates = F.array(
        *[
            F.struct(F.lit(i + 1).alias("gate_order"), F.lit(g).alias("gate"), state(g).alias("state"))
            for i, g in enumerate(GATES)
        ]
    )
    return routed.select("tx_id", F.inline(gates))


def knob_mode(knob: float) -> str:
    if knob <= 0.25:
        return "cost_first"
    if knob >= 0.75:
        return "acceptance_first"
    return "balanced"


def decision_reasons(tx: DataFrame, policy: Policy) -> DataFrame:
    """Ordered reason codes per decision, taken from the gate flags."""
    routed = routed_frame(tx, policy)
    hard = F.col("is_hard_decline")
    capped = ~hard & F.col("is_capped")
    stopped = hard | capped
    low = F.col("_low")
    reasons = F.when(
        stopped,
        F.array_compact(F.array(F.when(hard, F.lit("hard_decline")).otherwise(F.lit("retry_cap")), F.when(low, F.lit("low_issuer")))),
    ).otherwise(
        F.array_compact(
            F.array(
                F.when(F.col("_in_matrix"), F.lit("issuer_matrix")),
                F.when(F.col("is_cron"), F.lit("cron")),
                F.when(low, F.lit("low_issuer")),
                F.when(F.col("issuer").isNull(), F.lit("no_issuer")),
                F.lit(knob_mode(policy.knob)),
                F.when(F.col("guardrail_fired"), F.lit("guardrail")),
            )
        )
    )
    out = routed.select("tx_id", F.posexplode(reasons).alias("pos", "reason"))
    return out.select("tx_id", (F.col("pos") + 1).cast("int").alias("position"), "reason")


SCENARIO_TYPE = (
    "array<struct<scenario_id:int,s_knob:double,s_guardrail:double,s_fee_psp:string,"
    "s_fee_delta:double,s_outage:string>>"
)


def _scenario_terms(r) -> dict:
    """One scenario as the knob, guardrail, fee change and outage it applies."""
    fee_change = r["scenario_kind"] == "fee_change"
    return {
        "scenario_id": int(r["scenario_id"]),
        "s_knob": float(r["knob"]),
        "s_guardrail": float(r["guardrail"]),
        "s_fee_psp": r["fee_psp"] if fee_change else None,
        "s_fee_delta": float(r["fee_delta"]) if fee_change and r["fee_delta"] is not None else 0.0,
        "s_outage": r["outage_psp"] if r["scenario_kind"] == "outage" else None,
    }


def _scenario_rows(scenarios: DataFrame) -> list:
    rows = scenarios.collect()
    for r in rows:
        check_dials(r["knob"], r["guardrail"])
    return rows


def routing_groups(tx: DataFrame, policy: Policy) -> DataFrame:
    """Transactions counted by all that their routing depends on.

    A decision depends only on the issuer's matrix entry, the cron flag and
    the stop gates, none of which a scenario changes. So transactions are
    aggregated (map-side) to one row per routing key, and only those rows --
    bounded by the size of the fixed matrix, not by the data -- are routed.
    """
    norm = normalize_transactions(tx)
    folded = fold_matrix(policy.matrix)
    keyed = lookup_join(norm, folded, "issuer", "issuer_key", row_limit=MATRIX_BROADCAST_ROW_LIMIT)
    keyed = keyed.withColumn("_low", F.coalesce(F.col("_low"), F.lit(False)))
    hard = is_hard_decline(F.col("error_message"), policy.hard_decline_patterns)
    capped = F.col("attempt_number") >= cap_expr(F.col("_low"), F.col("is_cron"))
    keyed = keyed.withColumn("stop_kind", F.when(hard, F.lit("hard")).when(capped, F.lit("cap")))
    groups = keyed.groupBy("issuer_key", "is_cron", "stop_kind").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount_sum"),
    )
    groups = lookup_join(groups, folded.withColumnRenamed("issuer_key", "_mk"), "issuer_key", "_mk",
                         row_limit=MATRIX_BROADCAST_ROW_LIMIT).drop("_mk")
    # The stop gates were decided before aggregation and are passed through.
    return groups.withColumns(
        {
            "_low": F.coalesce(F.col("_low"), F.lit(False)),
            "is_hard_decline": F.col("stop_kind").eqNullSafe(F.lit("hard")),
            "is_capped": F.col("stop_kind").eqNullSafe(F.lit("cap")),
            "error_message": F.lit(None).cast("string"),
            "attempt_number": F.lit(None).cast("int"),
        }
    )


def route_scenarios(groups: DataFrame, policy: Policy, scenarios: DataFrame) -> DataFrame:
    """Routing groups under every scenario: one row per scenario and group.

    The scenario table lists the cases to compare and does not grow with the
    traffic; it enters the plan as one JSON literal that the optimizer folds
    into a single constant array.
    """
    terms = [_scenario_terms(r) for r in _scenario_rows(scenarios)]
    expanded = groups.select("*", F.inline(F.from_json(F.lit(json.dumps(terms)), SCENARIO_TYPE)))
    cands = F.filter(
        F.transform(
            policy.candidates(),
            lambda c: c.withField(
                "fee",
                c["fee"] + F.when(c["psp"] == F.col("s_fee_psp"), F.col("s_fee_delta")).otherwise(F.lit(0.0)),
            ),
        ),
        lambda c: F.col("s_outage").isNull() | (c["psp"] != F.col("s_outage")),
    )
    return route_columns(expanded, cands, F.col("s_knob"), F.col("s_guardrail"), policy.hard_decline_patterns)


def policy_sweep(tx: DataFrame, policy: Policy, scenarios: DataFrame) -> DataFrame:
    """Route the whole table under every scenario; totals per chosen processor."""
    routed = route_scenarios(routing_groups(tx, policy), policy, scenarios)
    out = routed.groupBy("scenario_id", "recommended_psp").agg(
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.sum("amount_sum"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
        F.sum(F.col("amount_sum").cast("double") * F.col("expected_cost_pct")).alias("fee_if_approved"),
    )
    return out.orderBy("scenario_id", "recommended_psp")


def _chosen_rate() -> Column:
    """The approval rate that scoring used for the recommended processor."""
    return F.get(F.filter(F.col("_ranked"), lambda r: r["psp"] == F.col("recommended_psp")), 0)["ar_score"]


def scenario_impact(tx: DataFrame, policy: Policy, scenarios: DataFrame) -> DataFrame:
    """What each scenario changes against ``policy`` as it stands.

    Per scenario: transactions that go to another processor, and the change in
    expected collections and in fees. Stopped transactions are stopped under
    every scenario and add nothing. Both decisions are taken per routing group,
    so the transactions are read once however many scenarios there are.
    """
    groups = routing_groups(tx, policy)
    now = route_columns(
        groups, policy.candidates(), F.lit(float(policy.knob)), F.lit(float(policy.guardrail)), policy.hard_decline_patterns
    )
    now = now.select(
        *groups.columns,
        F.col("recommended_psp").alias("psp_now"),
        F.col("expected_cost_pct").alias("cost_now"),
        _chosen_rate().alias("rate_now"),
    )
    routed = route_scenarios(now, policy, scenarios).where(F.col("stop_kind").isNull())
    amount = F.coalesce(F.col("amount_sum"), F.lit(0)).cast("double")
    changes = routed.groupBy("scenario_id").agg(
        F.sum(F.when(F.col("recommended_psp") != F.col("psp_now"), F.col("transactions")).otherwise(0)).alias("rerouted"),
        F.round(F.sum(amount * (_chosen_rate() - F.col("rate_now"))), 2).alias("collected_change"),
        F.round(F.sum(amount * (F.col("expected_cost_pct") - F.col("cost_now"))), 2).alias("fee_change"),
    )
    out = scenarios.select("scenario_id").join(changes, "scenario_id", "left")
    return out.fillna(0, ["rerouted", "collected_change", "fee_change"]).orderBy("scenario_id")


OUTCOME_COLUMNS = ("payment_processor", "is_approved")


def backtest_decisions(attempts: DataFrame, policy: Policy) -> DataFrame:
    """The decision for each past attempt beside what was done and what came of it.

    ``attempts`` are transactions that carry ``OUTCOME_COLUMNS``. A processor
    that is not known did not follow the router.
    """
    routed = routed_frame(attempts, policy, keep=OUTCOME_COLUMNS)
    followed = F.coalesce(F.col("payment_processor") == F.col("recommended_psp"), F.lit(False))
    return routed.select(*DECISION_COLUMNS, "issuer", "amount", *OUTCOME_COLUMNS, followed.alias("followed_router"))


def backtest_gain(decisions: DataFrame) -> DataFrame:
    """Approval of attempts that went where the router would send them, against the others.

    One row per issuer and recommended processor, 'none' for attempts that the
    router would have stopped: what those collected is in ``other_collected``.
    """
    followed, approved = F.col("followed_router"), F.col("is_approved") == 1
    per = decisions.groupBy("issuer", "recommended_psp").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(followed).alias("followed"),
        F.count_if(followed & approved).alias("_ok"),
        F.count_if(~followed & approved).alias("_other_ok"),
        F.coalesce(F.sum(F.when(~followed & approved, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("other_collected"),
    )
    others = F.col("attempts") - F.col("followed")
    per = per.withColumns({"followed_rate": ratio(F.col("_ok"), F.col("followed")), "other_rate": ratio(F.col("_other_ok"), others)})
    per = per.withColumn("gain_pts", F.lit(100.0) * (F.col("followed_rate") - F.col("other_rate")))
    return per.select(
        "issuer", "recommended_psp", "attempts", "followed", "followed_rate", "other_rate", "gain_pts", "other_collected"
    ).orderBy(F.col("issuer").asc_nulls_last(), "recommended_psp")
