"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is one standalone statement over the source tables, registered
as views under their own names (``payment_events``, ``card_bins``, ``loans``,
``transactions``, ``processor_policy``, ``issuer_matrix``,
``routing_scenarios``). The statements restate every rule independently of
the Spark code: routing, for instance, scores one row per transaction and
processor and ranks with ``row_number`` instead of sorting arrays. The tests
compare each job with its statement.
"""

from __future__ import annotations

from cardpulse.functions.declines import HARD_DECLINE_CLASS_OF, HARD_DECLINE_PATTERNS
from cardpulse.functions.text import WHITESPACE_CLASS
from cardpulse.functions.timeparse import ACCEPTED_TIME_PATTERN

_STRIP = f"'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$'"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, {_STRIP}, '', 'g')"


def _clean(c: str) -> str:
    return f"nullif(lower({_strip(c)}), '')"


def _bin(c: str) -> str:
    return f"nullif(regexp_replace({_strip(c)}, '\\.0$', ''), '')"


def _contains_any(c: str, patterns: list[str]) -> str:
    return "coalesce(" + " OR ".join(f"contains({c}, {_q(p)})" for p in patterns) + ", false)"


def _hard(c: str) -> str:
    return _contains_any(c, HARD_DECLINE_PATTERNS)


def _rpct(a: str, n: str) -> str:
    return f"round_even(CAST({a} AS DOUBLE) / CAST({n} AS DOUBLE) * 100.0 * 10.0, 0) / 10.0"


def _ratio(a: str, n: str) -> str:
    return f"CAST({a} AS DOUBLE) / CAST(nullif({n}, 0) AS DOUBLE)"


_TEXT_COLS = [
    "payment_status",
    "payment_processor",
    "payment_type",
    "payment_method",
    "collection_gateway",
    "error_message",
    "error_code",
]
_CRON_GW = _contains_any("collection_gateway", ["cron", "auto", "batch", "schedule"])


def _tier(a: str, edges: list[tuple[int | None, str]]) -> str:
    parts = []
    for edge, label in edges:
        cond = f"{a} > 0" if edge is None else f"{a} > 0 AND {a} <= {edge}"
        parts.append(f"WHEN {cond} THEN {_q(label)}")
    return "CASE " + " ".join(parts) + " END"


_FINE = [(200, "0-200"), (500, "200-500"), (1000, "500-1k"), (2000, "1k-2k"), (5000, "2k-5k"), (None, "5k+")]
_COARSE = [(200, "0-200"), (500, "200-500"), (1000, "500-1k"), (2000, "1k-2k"), (None, "2k+")]

# Cleaned events, card rows, terminal rows and the BIN dimension.
BASE_CTES = f"""
pe_text AS (
  SELECT *, regexp_replace({_strip('event_timestamp')}, ' UTC$', '') AS _t FROM payment_events
),
clean0 AS (
  SELECT event_id, installment_id, event_timestamp,
    CASE WHEN regexp_full_match(_t, {_q(ACCEPTED_TIME_PATTERN)}) AND CAST(substr(_t, 12, 2) AS INT) < 24
         THEN try_cast(regexp_replace(replace(_t, 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS event_time,
    {', '.join(f'{_clean(c)} AS {c}' for c in _TEXT_COLS)},
    installment_amount, {_bin('bin')} AS bin
  FROM pe_text
),
clean AS (
  SELECT *, CAST(hour(event_time) AS INT) AS hour_utc, CAST(event_time AS DATE) AS event_date FROM clean0
),
card AS (
  SELECT *, CASE WHEN payment_status = 'complete' THEN 1 ELSE 0 END AS is_approved,
    coalesce(payment_status IN ('complete', 'failed'), false) AS is_terminal,
    {_CRON_GW} AS is_cron_gateway,
    {_CRON_GW} OR coalesce(hour_utc BETWEEN 6 AND 12, false) AS is_cron_broad,
    {_tier('installment_amount', _FINE)} AS amount_tier,
    {_tier('installment_amount', _COARSE)} AS coarse_tier,
    CASE WHEN hour_utc < 6 THEN '00-06 UTC' WHEN hour_utc < 12 THEN '06-12 UTC'
         WHEN hour_utc < 18 THEN '12-18 UTC' WHEN hour_utc < 24 THEN '18-24 UTC' END AS hour_bucket
  FROM clean WHERE payment_method = 'card'
),
term AS (SELECT * FROM card WHERE is_terminal),
bins AS (
  SELECT {_bin('card_bin')} AS card_bin, card_bank_normalized AS issuer, card_funding_type, card_type, card_brand
  FROM card_bins
),
eterm AS (SELECT t.*, b.issuer, b.card_funding_type, b.card_type, b.card_brand FROM term t LEFT JOIN bins b ON t.bin = b.card_bin),
ecard AS (SELECT c.*, b.issuer, b.card_funding_type, b.card_type, b.card_brand FROM card c LEFT JOIN bins b ON c.bin = b.card_bin),
seq AS (
  SELECT *,
    CASE WHEN installment_id IS NOT NULL THEN CAST(row_number() OVER w AS INT) END AS attempt_n,
    CASE WHEN installment_id IS NOT NULL THEN lag(payment_processor) OVER w END AS prev_psp,
    CASE WHEN installment_id IS NOT NULL THEN lag(error_message) OVER w END AS prev_error,
    CASE WHEN installment_id IS NOT NULL THEN lead(is_approved) OVER w END AS true_next_status
  FROM term
  WINDOW w AS (PARTITION BY installment_id ORDER BY event_time ASC NULLS LAST, event_id ASC)
)
"""


def _with(body: str) -> str:
    return "WITH " + BASE_CTES.strip() + "\n" + body


def _cut(source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return _with(
        f"SELECT {k}, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
        f"{_ratio('sum(is_approved)', 'count(*)')} AS approval_rate FROM {source} GROUP BY {k}"
    )


def _ar_cut(source: str, keys: list[str], where: str = "true") -> str:
    k = ", ".join(keys)
    return _with(
        f"SELECT {k}, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
        f"{_rpct('sum(is_approved)', 'count(*)')} AS ar FROM {source} WHERE {where} GROUP BY {k}"
    )


def _high_volume(source: str = "eterm", issuer: str = "issuer", min_attempts: int = 1000) -> str:
    return (
        f"SELECT * FROM {source} WHERE {issuer} IN "
        f"(SELECT {issuer} FROM {source} WHERE {issuer} IS NOT NULL GROUP BY {issuer} HAVING count(*) >= {min_attempts})"
    )


INGEST_PAYMENT_EVENTS_SQL = _with(
    "SELECT event_id, installment_id, event_time, hour_utc, payment_status, payment_processor, payment_type, "
    "payment_method, collection_gateway, error_message, error_code, installment_amount, bin FROM clean"
)
INGEST_CARD_BINS_SQL = _with("SELECT * FROM bins")
INGEST_LOANS_SQL = (
    "SELECT loan_id, customer_id, merchant_id, total_amount, installments, status, created_at FROM loans"
)
SOURCE_ROW_COUNTS_SQL = (
    "SELECT 'payment_events' AS source, CAST(count(*) AS BIGINT) AS n FROM payment_events "
    "UNION ALL SELECT 'loans', CAST(count(*) AS BIGINT) FROM loans "
    "UNION ALL SELECT 'card_bins', CAST(count(*) AS BIGINT) FROM card_bins"
)
CLEAN_STRINGS_SQL = (
    "SELECT event_id, installment_id, event_timestamp, "
    + ", ".join(f"{_clean(c)} AS {c}" for c in _TEXT_COLS)
    + ", installment_amount, bin FROM payment_events"
)
PARSE_EVENT_TIME_SQL = _with("SELECT event_id, event_time, hour_utc FROM clean")
CARD_EVENTS_SQL = _with(
    "SELECT event_id, installment_id, event_time, hour_utc, payment_status, payment_processor, "
    "collection_gateway, error_message, installment_amount, bin FROM card"
)
FLAG_OUTCOMES_SQL = _with("SELECT event_id, payment_status, is_approved, is_terminal FROM card")
TERMINAL_ATTEMPTS_SQL = _with(
    "SELECT event_id, installment_id, event_time, payment_status, payment_processor, collection_gateway, "
    "error_message, installment_amount, bin, is_approved FROM term"
)
FLAG_CRON_GATEWAY_OR_HOUR_SQL = _with("SELECT event_id, collection_gateway, hour_utc, is_cron_broad FROM card")
FLAG_CRON_GATEWAY_SQL = _with("SELECT event_id, collection_gateway, is_cron_gateway FROM card")
AMOUNT_TIERS_SQL = _with("SELECT event_id, installment_amount, amount_tier, coarse_tier FROM card")
HOUR_BUCKETS_SQL = _with("SELECT event_id, hour_utc, hour_bucket FROM card")
ENRICH_WITH_BINS_SQL = _with(
    "SELECT event_id, bin, payment_status, payment_processor, issuer, card_funding_type, card_type, card_brand FROM ecard"
)
HIGH_VOLUME_ISSUER_ATTEMPTS_SQL = _with(
    f"SELECT event_id, issuer, payment_processor, card_funding_type, is_approved FROM ({_high_volume()})"
)
APPROVAL_BY_SQL = _cut("term", ["payment_type"])
CARD_SHARE_SQL = _with(
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(payment_method = 'card') AS BIGINT) AS card_rows, "
    "100.0 * count_if(payment_method = 'card') / CAST(nullif(count(*), 0) AS DOUBLE) AS card_pct FROM clean"
)
CRON_SHARE_SQL = _with(
    "SELECT CAST(count_if(is_cron_broad) AS BIGINT) AS cron_rows, CAST(count(*) AS BIGINT) AS card_rows, "
    "100.0 * count_if(is_cron_broad) / CAST(nullif(count(*), 0) AS DOUBLE) AS cron_pct FROM card"
)
_OUTCOMES = (
    "SELECT installment_id, CAST(count(event_id) AS BIGINT) AS attempts, CAST(max(is_approved) AS INT) AS any_approved, "
    "first(installment_amount ORDER BY event_time ASC NULLS LAST, event_id ASC) "
    "FILTER (WHERE installment_amount IS NOT NULL) AS amount "
    "FROM term WHERE installment_id IS NOT NULL GROUP BY installment_id"
)
INSTALLMENT_OUTCOMES_SQL = _with(_OUTCOMES)
ATTEMPT_APPROVAL_RATE_SQL = _with(
    "SELECT CAST(count(*) AS BIGINT) AS card_rows, CAST(count_if(is_terminal) AS BIGINT) AS terminal_rows, "
    "CAST(coalesce(sum(is_approved), 0) AS BIGINT) AS approvals, "
    f"{_ratio('sum(is_approved)', 'count(*)')} AS rate_all_rows, "
    f"{_ratio('sum(is_approved)', 'count_if(is_terminal)')} AS rate_terminal FROM card"
)
INSTALLMENT_APPROVAL_RATE_SQL = _with(
    f"SELECT CAST(count(*) AS BIGINT) AS installments, CAST(count_if(any_approved = 1) AS BIGINT) AS collected, "
    f"{_ratio('count_if(any_approved = 1)', 'count(*)')} AS installment_rate FROM ({_OUTCOMES})"
)
APPROVAL_BY_PROCESSOR_SQL = _cut("term", ["payment_processor"])
APPROVAL_BY_GATEWAY_SQL = _cut("term", ["collection_gateway"])
APPROVAL_BY_ISSUER_SQL = _cut("eterm", ["issuer"])
APPROVAL_BY_AMOUNT_TIER_SQL = _cut("term", ["amount_tier"])
APPROVAL_BY_HOUR_BUCKET_SQL = _cut("term", ["hour_bucket"])
APPROVAL_BY_PROCESSOR_GATEWAY_SQL = _cut("term", ["payment_processor", "collection_gateway"])
BIN_MATCH_RATE_SQL = _with(
    "SELECT CAST(count(*) AS BIGINT) AS enriched_rows, CAST(count(card_funding_type) AS BIGINT) AS with_funding, "
    "100.0 * count(card_funding_type) / CAST(nullif(count(*), 0) AS DOUBLE) AS match_pct FROM ecard"
)
APPROVAL_BY_PROCESSOR_FUNDING_SQL = _ar_cut("eterm", ["payment_processor", "card_funding_type"])
FUNDING_PIVOT_SQL = _with(
    "SELECT payment_processor, "
    + ", ".join(
        f"max(ar) FILTER (WHERE card_funding_type = '{f}') AS ar_{f}" for f in ("credit", "debit", "prepaid")
    )
    + ", "
    + ", ".join(
        f"CAST(max(attempts) FILTER (WHERE card_funding_type = '{f}') AS BIGINT) AS attempts_{f}"
        for f in ("credit", "debit", "prepaid")
    )
    + " FROM (SELECT payment_processor, card_funding_type, count(*) AS attempts, "
    + _rpct("sum(is_approved)", "count(*)")
    + " AS ar FROM eterm GROUP BY ALL) "
    "WHERE payment_processor IS NOT NULL AND card_funding_type IN ('credit', 'debit', 'prepaid') "
    "GROUP BY payment_processor"
)
VOLUME_CONCENTRATION_SQL = _with(
    "SELECT payment_processor, attempts, approvals, total_amount, approved_amount, "
    f"{_rpct('attempts', 'sum(attempts) OVER ()')} AS share_of_attempts, "
    f"round_even(CAST(approvals AS DOUBLE) / CAST(nullif(sum(approvals) OVER (), 0) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 "
    "AS share_of_approvals, "
    f"{_rpct('approvals', 'attempts')} AS ar FROM ("
    "SELECT payment_processor, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
    "CAST(coalesce(sum(installment_amount), 0) AS DECIMAL(38,2)) AS total_amount, "
    "CAST(coalesce(sum(installment_amount) FILTER (WHERE is_approved = 1), 0) AS DECIMAL(38,2)) AS approved_amount "
    "FROM term GROUP BY payment_processor)"
)
APPROVAL_BY_PROCESSOR_FUNDING_TIER_SQL = _ar_cut(
    "eterm", ["payment_processor", "card_funding_type", "coarse_tier"], "card_funding_type IN ('credit', 'debit')"
)
APPROVAL_BY_PROCESSOR_CRON_FUNDING_SQL = _ar_cut(
    "eterm", ["payment_processor", "is_cron_gateway", "card_funding_type"], "card_funding_type IN ('credit', 'debit')"
)
ISSUER_PROCESSOR_MATRIX_SQL = _with(
    "SELECT issuer, "
    + ", ".join(
        f"round_even(CAST(sum(is_approved) FILTER (WHERE payment_processor = '{p}') AS DOUBLE) / "
        f"CAST(nullif(count_if(payment_processor = '{p}'), 0) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 AS ar_{p.replace('-', '_')}"
        for p in ("psp-c", "psp-o", "psp-e", "psp-d")
    )
    + f", CAST(count(*) AS BIGINT) AS total_attempts FROM ({_high_volume()}) GROUP BY issuer"
)
BEST_PROCESSOR_BY_ISSUER_SQL = _with(
    "SELECT issuer, "
    "first(c.payment_processor ORDER BY rate DESC, coalesce(p.tie_order, 2147483647), c.payment_processor) AS best_psp, "
    "max(rate) AS best_rate, min(rate) AS worst_rate, 100.0 * (max(rate) - min(rate)) AS spread_pts, "
    "CAST(count(*) AS INT) AS cells FROM ("
    f"SELECT issuer, payment_processor, {_ratio('sum(is_approved)', 'count(*)')} AS rate "
    f"FROM ({_high_volume()}) WHERE payment_processor IS NOT NULL GROUP BY issuer, payment_processor) c "
    "LEFT JOIN processor_policy p ON p.psp = c.payment_processor GROUP BY issuer"
)
ISSUER_CRON_HOUR_CUT_SQL = _ar_cut(
    f"(SELECT {_clean('issuer')} AS issuer, is_cron_gateway, hour_bucket, is_approved FROM eterm) AS rows",
    ["issuer", "is_cron_gateway", "hour_bucket"],
)
CRON_GAP_BY_ISSUER_PROCESSOR_SQL = _with(
    "SELECT issuer, psp, cron_attempts, cron_approvals, "
    f"{_rpct('cron_approvals', 'nullif(cron_attempts, 0)')} AS cron_ar, other_attempts, other_approvals, "
    f"{_rpct('other_approvals', 'nullif(other_attempts, 0)')} AS other_ar, "
    f"{_rpct('cron_approvals', 'nullif(cron_attempts, 0)')} - {_rpct('other_approvals', 'nullif(other_attempts, 0)')} "
    "AS gap_pts FROM ("
    "SELECT issuer, payment_processor AS psp, CAST(count(*) FILTER (WHERE is_cron_gateway) AS BIGINT) AS cron_attempts, "
    "CAST(coalesce(sum(is_approved) FILTER (WHERE is_cron_gateway), 0) AS BIGINT) AS cron_approvals, "
    "CAST(count(*) FILTER (WHERE NOT is_cron_gateway) AS BIGINT) AS other_attempts, "
    "CAST(coalesce(sum(is_approved) FILTER (WHERE NOT is_cron_gateway), 0) AS BIGINT) AS other_approvals "
    f"FROM (SELECT {_clean('issuer')} AS issuer, payment_processor, is_cron_gateway, is_approved FROM eterm) AS rows "
    "WHERE issuer IS NOT NULL AND payment_processor IS NOT NULL GROUP BY issuer, payment_processor)"
)
DECLINE_REASONS_BY_FUNDING_SQL = _with(
    "SELECT m.payment_processor, m.card_funding_type, m.error_message, CAST(m.occurrences AS BIGINT) AS occurrences, "
    "m.occurrences / CAST(c.failures AS DOUBLE) AS share, CAST(m.rnk AS INT) AS rank FROM ("
    "SELECT payment_processor, card_funding_type, error_message, count(*) AS occurrences, "
    "row_number() OVER (PARTITION BY payment_processor, card_funding_type ORDER BY count(*) DESC, error_message ASC) AS rnk "
    "FROM eterm WHERE payment_status = 'failed' AND error_message IS NOT NULL "
    "GROUP BY payment_processor, card_funding_type, error_message) AS m "
    "JOIN (SELECT payment_processor, card_funding_type, count(*) AS failures FROM eterm WHERE payment_status = 'failed' "
    "GROUP BY payment_processor, card_funding_type) AS c "
    "ON m.payment_processor IS NOT DISTINCT FROM c.payment_processor "
    "AND m.card_funding_type IS NOT DISTINCT FROM c.card_funding_type WHERE m.rnk <= 5"
)
TOP_ISSUERS_SQL = _cut("eterm", ["issuer"]) + " ORDER BY approval_rate DESC, issuer ASC NULLS LAST LIMIT 20"
TOP_FAILURE_REASONS_SQL = _with(
    "SELECT error_message, CAST(count(*) AS BIGINT) AS occurrences FROM term "
    "WHERE collection_gateway = 'admin-dashboard-nextpayment' AND payment_status = 'failed' AND error_message IS NOT NULL "
    "GROUP BY error_message ORDER BY occurrences DESC, error_message ASC LIMIT 15"
)
NUMBER_ATTEMPTS_SQL = _with("SELECT event_id, installment_id, event_time, is_approved, attempt_n FROM seq")
APPROVAL_BY_ATTEMPT_SQL = _with(
    "SELECT attempt_n, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
    f"{_ratio('sum(is_approved)', 'count(*)')} AS approval_rate FROM seq WHERE attempt_n IS NOT NULL "
    "GROUP BY attempt_n ORDER BY attempt_n LIMIT 10"
)
_HOUR_US = 3_600_000_000
RETRY_INTERVAL_APPROVAL_SQL = _with(
    "SELECT interval_bucket, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
    + _ratio("sum(is_approved)", "count(*)")
    + " AS approval_rate FROM (SELECT is_approved, CASE WHEN gap IS NULL THEN NULL "
    f"WHEN gap < {_HOUR_US} THEN '0-1h' WHEN gap < {6 * _HOUR_US} THEN '1-6h' WHEN gap < {24 * _HOUR_US} THEN '6-24h' "
    f"WHEN gap < {72 * _HOUR_US} THEN '1-3d' ELSE '3d+' END AS interval_bucket FROM ("
    "SELECT is_approved, row_number() OVER w AS n, epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS gap "
    "FROM term WHERE installment_id IS NOT NULL "
    "WINDOW w AS (PARTITION BY installment_id ORDER BY event_time ASC NULLS LAST, event_id ASC)) WHERE n >= 2) "
    "GROUP BY interval_bucket"
)
INSTALLMENT_TIME_TO_COLLECT_SQL = _with(
    "SELECT gateway, time_bucket, CAST(count(*) AS BIGINT) AS installments, "
    "count(*) / CAST(sum(count(*)) OVER (PARTITION BY gateway) AS DOUBLE) AS share FROM ("
    "SELECT gateway, CASE WHEN gap IS NULL THEN NULL "
    f"WHEN gap < {_HOUR_US} THEN '0-1h' WHEN gap < {6 * _HOUR_US} THEN '1-6h' WHEN gap < {24 * _HOUR_US} THEN '6-24h' "
    f"WHEN gap < {72 * _HOUR_US} THEN '1-3d' ELSE '3d+' END AS time_bucket FROM ("
    "SELECT gateway, epoch_us(collect_time) - epoch_us(first_time) AS gap FROM ("
    "SELECT installment_id, "
    "first(event_time ORDER BY event_time ASC NULLS LAST, event_id ASC) AS first_time, "
    "first(event_time ORDER BY event_time ASC NULLS LAST, event_id ASC) FILTER (WHERE is_approved = 1) AS collect_time, "
    "first(collection_gateway ORDER BY event_time ASC NULLS LAST, event_id ASC) FILTER (WHERE is_approved = 1) AS gateway, "
    "max(is_approved) AS collected "
    "FROM term WHERE installment_id IS NOT NULL GROUP BY installment_id) WHERE collected = 1)) "
    "GROUP BY gateway, time_bucket"
)
_NEXT = (
    "SELECT event_id, installment_id, error_message, "
    "CASE WHEN installment_id IS NOT NULL THEN lead(is_approved) OVER (PARTITION BY installment_id "
    "ORDER BY event_time ASC NULLS LAST, event_id ASC) END AS next_status, true_next_status "
    "FROM seq WHERE payment_status = 'failed'"
)
NEXT_ATTEMPT_OUTCOME_SQL = _with(_NEXT)
ERROR_RECOVERY_SQL = _with(
    "SELECT error_message, CAST(count(*) AS BIGINT) AS occurrences, avg(next_status) AS next_attempt_ar, "
    f"avg(true_next_status) AS recovery_rate FROM ({_NEXT}) GROUP BY error_message "
    "ORDER BY occurrences DESC, error_message ASC NULLS LAST LIMIT 30"
)
FLAG_PROCESSOR_SWITCH_SQL = _with(
    "SELECT event_id, installment_id, payment_processor, prev_psp, "
    "(prev_psp IS NOT NULL AND payment_processor IS DISTINCT FROM prev_psp) AS psp_switched FROM seq"
)
PROCESSOR_SWITCH_EFFECT_SQL = _with(
    "SELECT switch_group, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
    f"{_rpct('sum(is_approved)', 'count(*)')} AS ar FROM ("
    "SELECT *, CASE WHEN prev_psp IS NOT NULL AND payment_processor IS DISTINCT FROM prev_psp "
    "THEN 'Switched PSP' ELSE 'Same PSP' END AS switch_group FROM seq WHERE attempt_n >= 2) GROUP BY switch_group"
)
PROCESSOR_SWITCH_BY_ERROR_SQL = _with(
    "SELECT prev_error, switch_group, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
    f"{_rpct('sum(is_approved)', 'count(*)')} AS ar FROM ("
    "SELECT prev_error, is_approved, CASE WHEN prev_psp IS NOT NULL AND payment_processor IS DISTINCT FROM prev_psp "
    "THEN 'Switched PSP' ELSE 'Same PSP' END AS switch_group FROM seq WHERE attempt_n >= 2) "
    "GROUP BY prev_error, switch_group"
)
TRANSACTIONS_FROM_EVENTS_SQL = _with(
    "SELECT s.event_id AS tx_id, s.installment_amount AS amount, b.issuer, b.card_funding_type AS funding_type, "
    "s.collection_gateway AS gateway, false AS is_cron, s.prev_error AS error_message, s.attempt_n AS attempt_number "
    "FROM seq s LEFT JOIN bins b ON s.bin = b.card_bin WHERE s.attempt_n IS NOT NULL"
)

# ---- routing ---------------------------------------------------------------------


def _routing_ctes(tx_source: str, knob: float = 0.5, guardrail: float = 0.10) -> str:
    k = f"CAST({knob!r} AS DOUBLE)"
    g = f"CAST({guardrail!r} AS DOUBLE)"
    return f"""
ntx AS (
  SELECT tx_id, amount, {_clean('issuer')} AS issuer, funding_type, gateway,
    coalesce(is_cron, false) OR coalesce(contains(lower(gateway), 'cron'), false) AS is_cron,
    {_clean('error_message')} AS error_message, CAST(coalesce(attempt_number, 1) AS INT) AS attempt_number
  FROM {tx_source}
),
mx AS (SELECT DISTINCT {_clean('issuer')} AS issuer, psp, rate, low_approval FROM issuer_matrix),
mxi AS (SELECT issuer, bool_or(low_approval) AS low FROM mx GROUP BY issuer),
flags AS (
  SELECT t.*, i.issuer IS NOT NULL AS in_matrix, coalesce(i.low, false) AS low, {_hard('t.error_message')} AS is_hard,
    CASE WHEN coalesce(i.low, false) THEN 2 WHEN t.is_cron THEN 3 ELSE 5 END AS cap
  FROM ntx t LEFT JOIN mxi i ON t.issuer = i.issuer
),
feeb AS (SELECT min(fee) AS mn, max(fee) AS mxf FROM processor_policy),
cand AS (
  SELECT f.tx_id, p.psp, p.fee, p.tie_order, p.cron_order, p.traffic_share, m.rate AS cell_rate,
    CAST(1.0 AS DOUBLE) - (p.fee - feeb.mn) / (feeb.mxf - feeb.mn + CAST(1e-9 AS DOUBLE)) AS cost_score,
    coalesce(m.rate, p.prior_rate) AS ar_score
  FROM flags f CROSS JOIN processor_policy p CROSS JOIN feeb
  LEFT JOIN mx m ON m.issuer = f.issuer AND m.psp = p.psp
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY score DESC, tie_order ASC) AS rnk
  FROM (SELECT *, (CAST(1.0 AS DOUBLE) - {k}) * cost_score + {k} * ar_score AS score FROM cand)
),
agg AS (
  SELECT tx_id, max(psp) FILTER (WHERE rnk = 1) AS p1, max(psp) FILTER (WHERE rnk = 2) AS p2,
    max(traffic_share) FILTER (WHERE rnk = 1) AS share1,
    coalesce(list(psp ORDER BY rnk) FILTER (WHERE rnk > 1), []) AS rank_fallbacks, count(*) AS n
  FROM ranked GROUP BY tx_id
),
guard AS (
  SELECT *, (coalesce(share1, 0.0) > CAST(1.0 AS DOUBLE) - {g} AND n > 1) AS fired FROM agg
),
guard2 AS (SELECT *, CASE WHEN fired THEN p2 ELSE p1 END AS gp FROM guard),
cronord AS (
  SELECT r.tx_id, list(r.psp ORDER BY r.cron_order, r.tie_order, r.psp) AS lst
  FROM ranked r JOIN guard2 g ON r.tx_id = g.tx_id WHERE NOT g.fired OR r.rnk > 1 GROUP BY r.tx_id
),
final AS (
  SELECT f.*, g.p1, g.rank_fallbacks, g.fired, g.gp,
    CASE WHEN f.is_cron THEN c.lst[1] ELSE g.gp END AS fp,
    CASE WHEN f.is_cron THEN c.lst[2:] ELSE g.rank_fallbacks END AS ffb,
    f.is_hard OR f.attempt_number >= f.cap AS stopped,
    NOT f.is_hard AND f.attempt_number >= f.cap AS capped
  FROM flags f JOIN guard2 g ON f.tx_id = g.tx_id JOIN cronord c ON f.tx_id = c.tx_id
),
decisions AS (
  SELECT d.tx_id, d.amount, d.is_hard, d.capped,
    CASE WHEN d.stopped THEN 'none' ELSE d.fp END AS recommended_psp,
    CASE WHEN d.stopped THEN CAST([] AS VARCHAR[]) ELSE d.ffb END AS fallback_psps,
    NOT d.stopped AS retry,
    CASE WHEN NOT d.stopped THEN coalesce(d.ffb[1], d.fp) END AS retry_on_psp,
    CAST(CASE WHEN d.is_hard THEN d.attempt_number ELSE d.cap END AS INT) AS max_attempts,
    CASE WHEN d.is_hard THEN 'hard decline: ' || d.error_message
         WHEN d.capped THEN 'retry cap reached (attempt ' || d.attempt_number || '/' || d.cap || ')' END AS stop_reason,
    CASE WHEN d.stopped THEN CAST(0.0 AS DOUBLE) ELSE r.fee END AS expected_cost_pct,
    CASE WHEN d.is_hard THEN CAST(0.0 AS DOUBLE) WHEN d.capped THEN NULL ELSE r.cell_rate END AS expected_ar,
    CASE WHEN d.is_hard THEN ['hard_decline'] WHEN d.capped THEN CAST([] AS VARCHAR[])
         ELSE list_filter([CASE WHEN d.is_cron THEN 'cron' END, CASE WHEN d.low THEN 'low_issuer' END], lambda x: x IS NOT NULL)
    END AS notes
  FROM final d LEFT JOIN ranked r ON r.tx_id = d.tx_id AND r.psp = d.fp
)
"""


def _routing(body: str, tx_source: str = "transactions", knob: float = 0.5, guardrail: float = 0.10) -> str:
    return "WITH " + _routing_ctes(tx_source, knob, guardrail).strip() + "\n" + body


_DECISION_COLS = (
    "tx_id, recommended_psp, fallback_psps, retry, retry_on_psp, max_attempts, stop_reason, "
    "expected_cost_pct, expected_ar, notes"
)

NORMALIZE_TRANSACTIONS_SQL = _routing("SELECT * FROM ntx")
FLAG_HARD_DECLINES_SQL = _routing("SELECT tx_id, error_message, is_hard AS is_hard_decline FROM flags")
APPLY_RETRY_CAPS_SQL = _routing(
    "SELECT tx_id, attempt_number, CAST(cap AS INT) AS cap, attempt_number >= cap AS is_capped FROM flags"
)
QUOTE_FEES_SQL = _routing(
    "SELECT c.tx_id, c.psp, c.fee AS fee_rate, CAST(t.amount AS DOUBLE) * c.fee AS fee_amount, c.cost_score "
    "FROM cand c JOIN ntx t ON c.tx_id = t.tx_id"
)
SCORE_CANDIDATES_SQL = _routing(
    "SELECT r.tx_id, r.psp, r.ar_score, r.score, r.psp = d.recommended_psp AS is_selected "
    "FROM ranked r JOIN decisions d ON r.tx_id = d.tx_id"
)
RANK_PROCESSORS_SQL = _routing("SELECT tx_id, p1 AS primary_psp, rank_fallbacks AS fallback_psps FROM agg")
APPLY_GUARDRAIL_SQL = _routing(
    "SELECT tx_id, gp AS primary_psp, rank_fallbacks AS fallback_psps, fired AS guardrail_fired FROM guard2"
)
APPLY_CRON_ORDER_SQL = _routing("SELECT tx_id, fp AS primary_psp, ffb AS fallback_psps FROM final")
EXPECTED_OUTCOME_SQL = _routing(
    "SELECT tx_id, recommended_psp, expected_cost_pct, CAST(amount AS DOUBLE) * expected_cost_pct AS fee_if_approved, "
    "expected_ar FROM decisions"
)
ROUTE_TRANSACTIONS_SQL = _routing(f"SELECT {_DECISION_COLS} FROM decisions")
ROUTE_STREAM_SQL = ROUTE_TRANSACTIONS_SQL
GATE_TRACE_SQL = _routing(
    "SELECT tx_id, CAST(g.gate_order AS INT) AS gate_order, g.gate, "
    "CASE g.gate "
    "WHEN 'hard_decline' THEN CASE WHEN is_hard THEN 'blocked' ELSE 'passed' END "
    "WHEN 'retry_cap' THEN CASE WHEN is_hard THEN 'skipped' WHEN capped THEN 'blocked' ELSE 'passed' END "
    "WHEN 'channel' THEN CASE WHEN stopped THEN 'skipped' WHEN is_cron THEN 'modified' ELSE 'passed' END "
    "WHEN 'issuer_lookup' THEN CASE WHEN stopped THEN 'skipped' WHEN in_matrix THEN 'passed' ELSE 'modified' END "
    "WHEN 'scoring' THEN CASE WHEN stopped THEN 'skipped' ELSE 'passed' END "
    "ELSE CASE WHEN stopped THEN 'blocked' ELSE 'passed' END END AS state "
    "FROM final CROSS JOIN (VALUES (1, 'hard_decline'), (2, 'retry_cap'), (3, 'channel'), (4, 'issuer_lookup'), "
    "(5, 'scoring'), (6, 'final')) g(gate_order, gate)"
)
DECISION_REASONS_SQL = _routing(
    "SELECT tx_id, CAST(pos AS INT) AS position, reason FROM ("
    "SELECT tx_id, unnest(r) AS reason, unnest(generate_series(1, len(r))) AS pos FROM ("
    "SELECT tx_id, CASE WHEN stopped THEN list_filter([CASE WHEN is_hard THEN 'hard_decline' ELSE 'retry_cap' END, "
    "CASE WHEN low THEN 'low_issuer' END], lambda x: x IS NOT NULL) "
    "ELSE list_filter([CASE WHEN in_matrix THEN 'issuer_matrix' END, CASE WHEN is_cron THEN 'cron' END, "
    "CASE WHEN low THEN 'low_issuer' END, CASE WHEN issuer IS NULL THEN 'no_issuer' END, 'balanced', "
    "CASE WHEN fired THEN 'guardrail' END], lambda x: x IS NOT NULL) END AS r FROM final))"
)
# The replayed transactions may repeat a tx_id (copies in the log, BINs listed
# twice), so they are routed with a row key of their own.
REPLAY_ROUTING_ON_EVENTS_SQL = (
    "WITH "
    + BASE_CTES.strip()
    + ",\ntx_events AS (SELECT row_number() OVER () AS rk, s.event_id AS tx_id, s.installment_amount AS amount, "
    "b.issuer, b.card_funding_type AS funding_type, s.collection_gateway AS gateway, false AS is_cron, "
    "s.prev_error AS error_message, s.attempt_n AS attempt_number "
    "FROM seq s LEFT JOIN bins b ON s.bin = b.card_bin WHERE s.attempt_n IS NOT NULL),\n"
    + _routing_ctes("(SELECT rk AS tx_id, amount, issuer, funding_type, gateway, is_cron, error_message, attempt_number FROM tx_events)").strip()
    + "\nSELECT recommended_psp, CAST(count(*) AS BIGINT) AS transactions, "
    "CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount, "
    "sum(CAST(amount AS DOUBLE) * expected_cost_pct) AS fee_if_approved, "
    "CAST(count_if(is_hard) AS BIGINT) AS stopped_hard, CAST(count_if(capped) AS BIGINT) AS stopped_cap "
    "FROM decisions GROUP BY recommended_psp"
)

LEARN_POLICY_SQL = _with(
    "SELECT c.issuer, c.psp, round_even(c.rate * 1000.0, 0) / 1000.0 AS rate, "
    "round_even(p.prior_rate * 1000.0, 0) / 1000.0 AS prior_rate, "
    "round_even(p.traffic_share * 1000.0, 0) / 1000.0 AS traffic_share FROM ("
    f"SELECT issuer, payment_processor AS psp, {_ratio('sum(is_approved)', 'count(*)')} AS rate FROM ("
    + _high_volume(f"(SELECT * REPLACE ({_clean('issuer')} AS issuer) FROM eterm)")
    + ") WHERE payment_processor IS NOT NULL GROUP BY issuer, payment_processor) c LEFT JOIN ("
    f"SELECT payment_processor AS psp, {_ratio('sum(is_approved)', 'count(*)')} AS prior_rate, "
    "CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS traffic_share "
    "FROM term WHERE payment_processor IS NOT NULL GROUP BY payment_processor) p ON c.psp = p.psp"
)

# ---- monitors -------------------------------------------------------------------

_IN_POLICY = "event_time IS NOT NULL AND payment_processor IN (SELECT psp FROM processor_policy)"

PROCESSOR_RATE_ALERTS_SQL = _with(
    "SELECT window_start, psp, attempts, approvals, rate, baseline, 100.0 * (baseline - rate) AS drop_pts, "
    "100.0 * (baseline - rate) > 10.0 AS alert, 100.0 * (baseline - rate) > 15.0 AS circuit_breaker FROM ("
    "SELECT date_trunc('hour', event_time) AS window_start, t.payment_processor AS psp, "
    "CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
    f"{_ratio('sum(is_approved)', 'count(*)')} AS rate, any_value(p.prior_rate) AS baseline "
    f"FROM term t JOIN processor_policy p ON p.psp = t.payment_processor WHERE {_IN_POLICY} GROUP BY 1, 2)"
)
ISSUER_RATE_ANOMALIES_SQL = _with(
    "SELECT day, d.issuer, d.psp, attempts, approvals, observed_rate, m.rate AS matrix_rate, "
    "100.0 * (observed_rate - m.rate) AS diff_pts, abs(100.0 * (observed_rate - m.rate)) > 10.0 AS anomaly FROM ("
    f"SELECT event_date AS day, {_clean('issuer')} AS issuer, payment_processor AS psp, "
    "CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals, "
    f"{_ratio('sum(is_approved)', 'count(*)')} AS observed_rate FROM eterm "
    f"WHERE event_time IS NOT NULL AND {_clean('issuer')} IS NOT NULL AND payment_processor IS NOT NULL GROUP BY 1, 2, 3) d "
    f"JOIN (SELECT DISTINCT {_clean('issuer')} AS issuer, psp, rate FROM issuer_matrix) m "
    "ON m.issuer = d.issuer AND m.psp = d.psp"
)
VOLUME_SHARE_ALERTS_SQL = _with(
    "SELECT h.window_start, p.psp, CAST(coalesce(c.n, 0) AS BIGINT) AS attempts, "
    "CAST(coalesce(c.n, 0) AS DOUBLE) / CAST(h.total AS DOUBLE) AS share, "
    "CAST(coalesce(c.n, 0) AS DOUBLE) / CAST(h.total AS DOUBLE) > 0.9 AS over_90, coalesce(c.n, 0) = 0 AS zero_traffic, "
    "CAST(coalesce(c.n, 0) AS DOUBLE) / CAST(h.total AS DOUBLE) < 0.1 AS below_floor "
    f"FROM (SELECT date_trunc('hour', event_time) AS window_start, count(*) AS total FROM term WHERE {_IN_POLICY} GROUP BY 1) h "
    "CROSS JOIN processor_policy p "
    f"LEFT JOIN (SELECT date_trunc('hour', event_time) AS ws, payment_processor, count(*) AS n FROM term WHERE {_IN_POLICY} "
    "GROUP BY 1, 2) c ON c.ws = h.window_start AND c.payment_processor = p.psp"
)
HARD_DECLINE_SURGE_SQL = _with(
    "SELECT window_start, attempts, hard_declines, CAST(hard_declines AS DOUBLE) / CAST(attempts AS DOUBLE) AS share, "
    "CAST(hard_declines AS DOUBLE) / CAST(attempts AS DOUBLE) > 0.3 AS alert FROM ("
    "SELECT date_trunc('hour', event_time) AS window_start, CAST(count(*) AS BIGINT) AS attempts, "
    f"CAST(count_if({_hard('error_message')}) AS BIGINT) AS hard_declines FROM term WHERE event_time IS NOT NULL GROUP BY 1)"
)
RETRY_WASTE_SQL = _with(
    "SELECT event_date AS day, CAST(count(*) AS BIGINT) AS wasted_retries, CAST(sum(is_approved) AS BIGINT) AS approved "
    f"FROM seq WHERE installment_id IS NOT NULL AND {_hard('prev_error')} GROUP BY 1"
)
CRON_COLLECTION_TREND_SQL = _with(
    "SELECT day, installments, collected, daily_rate, baseline_7d, 100.0 * (baseline_7d - daily_rate) AS drop_pts FROM ("
    "SELECT *, avg(daily_rate) OVER (ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_7d FROM ("
    "SELECT day, date_diff('day', DATE '1970-01-01', day) AS dn, CAST(count(*) AS BIGINT) AS installments, "
    "CAST(count_if(ok = 1) AS BIGINT) AS collected, CAST(count_if(ok = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS daily_rate "
    "FROM (SELECT event_date AS day, installment_id, max(is_approved) AS ok FROM term "
    "WHERE is_cron_gateway AND event_time IS NOT NULL AND installment_id IS NOT NULL GROUP BY 1, 2) GROUP BY day))"
)
RETRY_DEPTH_DISTRIBUTION_SQL = _with(
    "SELECT CAST(d.depth AS INT) AS depth, CAST(count_if(o.attempts = d.depth) AS BIGINT) AS ending_at, "
    "CAST(count_if(o.attempts >= d.depth) AS BIGINT) AS reaching, "
    "CAST(count_if(o.attempts = d.depth AND o.any_approved = 1) AS BIGINT) AS collected_ending "
    f"FROM (SELECT unnest(generate_series(1, (SELECT max(attempts) FROM ({_OUTCOMES})))) AS depth) d "
    f"CROSS JOIN ({_OUTCOMES}) o GROUP BY d.depth"
)
UNKNOWN_ISSUER_RATE_SQL = _with(
    "SELECT event_date AS day, CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(t.bin IS NULL) AS BIGINT) AS missing_bin, "
    "CAST(count_if(t.bin IS NOT NULL AND k.card_bin IS NULL) AS BIGINT) AS unmatched_bin, "
    "CAST(count_if(NOT coalesce(k.has_issuer, false)) AS BIGINT) AS no_issuer, "
    "CAST(count_if(NOT coalesce(k.has_issuer, false)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS no_issuer_share "
    "FROM term t LEFT JOIN (SELECT card_bin, bool_or(issuer IS NOT NULL) AS has_issuer FROM bins "
    "WHERE card_bin IS NOT NULL GROUP BY card_bin) k ON t.bin = k.card_bin GROUP BY 1"
)
_MARGIN_ROWS = (
    "SELECT t.event_time, CASE WHEN t.event_id % 10 = 0 THEN 'control' ELSE 'routed' END AS arm, "
    "CASE WHEN t.is_approved = 1 AND t.installment_amount IS NOT NULL AND p.fee IS NOT NULL "
    "THEN CAST(t.installment_amount AS DOUBLE) * (CAST(1.0 AS DOUBLE) - p.fee) ELSE CAST(0.0 AS DOUBLE) END AS net "
    "FROM term t LEFT JOIN processor_policy p ON p.psp = t.payment_processor WHERE t.event_time IS NOT NULL"
)
_MARGIN = (
    "SELECT window_start, routed_attempts, control_attempts, routed_net, control_net, "
    "routed_net / CAST(nullif(routed_attempts, 0) AS DOUBLE) - control_net / CAST(nullif(control_attempts, 0) AS DOUBLE) AS delta, "
    "routed_net / CAST(nullif(routed_attempts, 0) AS DOUBLE) - control_net / CAST(nullif(control_attempts, 0) AS DOUBLE) < 0 AS alert "
    "FROM (SELECT date_trunc('hour', event_time) - to_hours(k) AS window_start, "
    "CAST(count_if(arm = 'routed') AS BIGINT) AS routed_attempts, CAST(count_if(arm = 'control') AS BIGINT) AS control_attempts, "
    "coalesce(sum(net) FILTER (WHERE arm = 'routed'), 0.0) AS routed_net, "
    "coalesce(sum(net) FILTER (WHERE arm = 'control'), 0.0) AS control_net "
    f"FROM ({_MARGIN_ROWS}) CROSS JOIN (SELECT unnest(range(0, 4)) AS k) GROUP BY 1)"
)
DELTA_MARGIN_SQL = _with(_MARGIN)
CHANNEL_SWITCH_CANDIDATES_SQL = _with(
    "SELECT installment_id, event_id, event_time FROM ("
    "SELECT *, row_number() OVER (PARTITION BY installment_id ORDER BY event_time ASC NULLS LAST, event_id ASC) AS k "
    "FROM term WHERE installment_id IS NOT NULL AND payment_status = 'failed' "
    "AND collection_gateway = 'admin-dashboard-nextpayment') WHERE k = 2"
)
_CLASSES: dict[str, list[str]] = {}
for _p in HARD_DECLINE_PATTERNS:
    _CLASSES.setdefault(HARD_DECLINE_CLASS_OF[_p], []).append(_p)
DATA_QUALITY_PROFILE_SQL = _with(
    "SELECT \"check\", subject, CAST(n AS BIGINT) AS n FROM ("
    + " UNION ALL ".join(
        f"SELECT 'error_spellings' AS \"check\", '{name}' AS subject, count(DISTINCT error_message) AS n "
        f"FROM payment_events WHERE {_contains_any(_clean('error_message'), pats)}"
        for name, pats in _CLASSES.items()
    )
    + " UNION ALL SELECT 'missing_bin', coalesce(payment_processor, 'null'), count_if(bin IS NULL) FROM card GROUP BY 2"
    f" UNION ALL SELECT 'payment_type', 'blank', count_if({_clean('payment_type')} IS NULL) FROM payment_events"
    f" UNION ALL SELECT 'payment_type', 'not_normalized', count_if({_clean('payment_type')} IS NOT NULL "
    f"AND payment_type <> {_clean('payment_type')}) FROM payment_events"
    " UNION ALL SELECT 'time_precision', 'seconds', count_if(event_time IS NOT NULL AND NOT regexp_matches(_t, '\\.\\d{1,6}Z?$')) "
    "FROM (SELECT c.event_time, regexp_replace(" + _strip("c.event_timestamp") + ", ' UTC$', '') AS _t FROM clean c)"
    " UNION ALL SELECT 'time_precision', 'fractional', count_if(event_time IS NOT NULL AND regexp_matches(_t, '\\.\\d{1,6}Z?$')) "
    "FROM (SELECT c.event_time, regexp_replace(" + _strip("c.event_timestamp") + ", ' UTC$', '') AS _t FROM clean c)"
    " UNION ALL SELECT 'time_precision', 'unparseable', count_if(event_timestamp IS NOT NULL AND event_time IS NULL) FROM clean"
    " UNION ALL SELECT 'time_precision', 'null', count_if(event_timestamp IS NULL) FROM clean"
    " UNION ALL SELECT 'perfect_cell', coalesce(payment_processor, 'null') || '|' || CASE WHEN is_cron_gateway "
    "THEN 'true' ELSE 'false' END, n FROM (SELECT payment_processor, is_cron_gateway, count(*) AS n, sum(is_approved) AS ok "
    "FROM term GROUP BY 1, 2) WHERE ok = n"
    " UNION ALL SELECT 'card_bins', 'conflicting_issuer', count(*) FROM (SELECT card_bin FROM bins WHERE card_bin IS NOT NULL "
    f"GROUP BY card_bin HAVING count(DISTINCT {_clean('issuer')}) > 1)"
    f" UNION ALL SELECT 'card_bins', 'funding_not_normalized', count_if({_clean('card_funding_type')} IS NOT NULL "
    f"AND card_funding_type <> {_clean('card_funding_type')}) FROM card_bins"
    ") WHERE n > 0"
)

BIN_CONFLICTS_SQL = _with(
    "SELECT r.card_bin, r.listings, r.issuers, r.funding_types, CAST(coalesce(a.n, 0) AS BIGINT) AS card_attempts, "
    "CAST(coalesce(a.n, 0) * (r.listings - 1) AS BIGINT) AS extra_join_rows FROM ("
    "SELECT card_bin, CAST(count(*) AS BIGINT) AS listings, "
    f"string_agg(DISTINCT {_clean('issuer')}, '|' ORDER BY {_clean('issuer')}) AS issuers, "
    f"string_agg(DISTINCT {_clean('card_funding_type')}, '|' ORDER BY {_clean('card_funding_type')}) AS funding_types "
    "FROM bins WHERE card_bin IS NOT NULL GROUP BY card_bin HAVING count(*) > 1) AS r "
    "LEFT JOIN (SELECT bin, count(*) AS n FROM card WHERE bin IS NOT NULL GROUP BY bin) AS a ON a.bin = r.card_bin"
)

# ---- installments: every attempt once, whatever the exports repeat -----------------

_ONCE = (
    BASE_CTES.strip()
    + """,
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS copy FROM term) WHERE copy = 1),
placed AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY installment_id) AS attempts
  FROM once WHERE installment_id IS NOT NULL
  WINDOW w AS (PARTITION BY installment_id ORDER BY event_time ASC NULLS LAST, event_id ASC)
)
"""
)
_COLLECTED = "(SELECT installment_id FROM placed WHERE is_approved = 1)"
MERGE_EVENT_EXPORTS_SQL = _with(
    "SELECT DISTINCT event_id, installment_id, event_time, hour_utc, payment_status, payment_processor, payment_type, "
    "payment_method, collection_gateway, error_message, error_code, installment_amount, bin FROM clean"
)
RETRY_STATE_STREAM_SQL = (
    f"WITH {_ONCE} SELECT installment_id, CAST(attempts AS BIGINT) AS attempts, installment_id IN {_COLLECTED} AS collected, "
    "error_message AS last_error, payment_processor AS last_psp, event_time AS last_event_time FROM placed WHERE place = attempts"
)
REPEAT_COLLECTIONS_SQL = (
    f"WITH {_ONCE} SELECT installment_id, CAST(count(*) AS BIGINT) AS charges, "
    "list(event_id ORDER BY place) FILTER (WHERE nth > 1) AS refund_events, "
    "CAST(coalesce(sum(installment_amount) FILTER (WHERE nth > 1), 0) AS DECIMAL(38,2)) AS refund_amount, "
    "CAST(count(DISTINCT payment_processor) AS BIGINT) AS processors FROM ("
    "SELECT *, row_number() OVER (PARTITION BY installment_id ORDER BY place) AS nth FROM placed WHERE is_approved = 1) "
    "GROUP BY installment_id HAVING count(*) > 1"
)
DECLINE_PATTERN_AUDIT_SQL = (
    f"WITH {_ONCE}, failures AS ("
    "SELECT o.error_message, p.place IS NOT NULL AND p.place < p.attempts AS retried, EXISTS (SELECT 1 FROM placed a "
    "WHERE a.installment_id = p.installment_id AND a.place > p.place AND a.is_approved = 1) AS recovered "
    "FROM once o LEFT JOIN placed p ON p.event_id = o.event_id WHERE o.payment_status = 'failed') "
    + " UNION ALL ".join(
        f"SELECT {_q(name)} AS pattern, CAST(count(*) AS BIGINT) AS failures, CAST(count_if(retried) AS BIGINT) AS retried, "
        f"CAST(count_if(recovered) AS BIGINT) AS recovered, {_ratio('count_if(recovered)', 'count_if(retried)')} AS recovery_rate "
        f"FROM failures WHERE {test}"
        for name, test in [(p, _contains_any("error_message", [p])) for p in HARD_DECLINE_PATTERNS]
        + [("none", f"NOT {_hard('error_message')}")]
    )
)
RETRY_WASTE_COST_SQL = (
    f"WITH {_ONCE}, retries AS (SELECT *, lag(error_message) OVER (PARTITION BY installment_id ORDER BY place) AS before FROM placed) "
    "SELECT event_date AS day, payment_processor, CAST(count(*) AS BIGINT) AS wasted_retries, "
    "sum(CAST(coalesce(installment_amount, 0) AS DOUBLE) * coalesce(fee, 0)) AS fees_spent, "
    "CAST(coalesce(sum(installment_amount) FILTER (WHERE is_approved = 1), 0) AS DECIMAL(38,2)) AS collected, "
    "sum(CAST(coalesce(installment_amount, 0) AS DOUBLE) * coalesce(fee, 0)) "
    "- CAST(coalesce(sum(installment_amount) FILTER (WHERE is_approved = 1), 0) AS DOUBLE) AS net_saving "
    f"FROM retries LEFT JOIN processor_policy ON psp = payment_processor WHERE {_hard('before')} GROUP BY 1, 2"
)
NEXT_ATTEMPT_PLAN_SQL = (
    f"WITH {_ONCE},\nnamed AS (SELECT card_bin, max({_clean('issuer')}) AS issuer FROM bins GROUP BY card_bin "
    f"HAVING count(DISTINCT {_clean('issuer')}) = 1),\n"
    "next_charge AS (SELECT installment_id AS tx_id, installment_amount AS amount, n.issuer, NULL AS funding_type, "
    "collection_gateway AS gateway, false AS is_cron, error_message, attempts + 1 AS attempt_number "
    f"FROM placed LEFT JOIN named n ON n.card_bin = bin WHERE place = attempts AND installment_id NOT IN {_COLLECTED}),\n"
    + _routing_ctes("next_charge", 0.5, 0.10).strip()
    + "\nSELECT d.tx_id AS installment_id, n.attempt_number, n.issuer, d.recommended_psp, d.fallback_psps, d.max_attempts, "
    "d.stop_reason, d.expected_ar, CAST(d.amount AS DOUBLE) * d.expected_cost_pct AS fee_if_approved "
    "FROM decisions d JOIN ntx n ON n.tx_id = d.tx_id"
)
ROUTING_BACKTEST_SQL = (
    "WITH "
    + BASE_CTES.strip()
    + ",\ntried AS (SELECT row_number() OVER () AS rk, s.*, b.issuer, b.card_funding_type FROM seq s "
    "LEFT JOIN bins b ON s.bin = b.card_bin WHERE s.attempt_n IS NOT NULL),\n"
    + _routing_ctes(
        "(SELECT rk AS tx_id, installment_amount AS amount, issuer, card_funding_type AS funding_type, collection_gateway AS gateway, "
        "false AS is_cron, prev_error AS error_message, attempt_n AS attempt_number FROM tried)", 0.5, 0.10
    ).strip()
    + ",\nbeside AS (SELECT n.issuer, d.recommended_psp, t.is_approved, t.installment_amount, "
    "coalesce(t.payment_processor = d.recommended_psp, false) AS f "
    "FROM decisions d JOIN tried t ON t.rk = d.tx_id JOIN ntx n ON n.tx_id = d.tx_id)\n"
    "SELECT issuer, recommended_psp, CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(f) AS BIGINT) AS followed, "
    "avg(is_approved) FILTER (WHERE f) AS followed_rate, avg(is_approved) FILTER (WHERE NOT f) AS other_rate, "
    "100.0 * (avg(is_approved) FILTER (WHERE f) - avg(is_approved) FILTER (WHERE NOT f)) AS gain_pts, "
    "CAST(coalesce(sum(installment_amount) FILTER (WHERE NOT f AND is_approved = 1), 0) AS DECIMAL(38,2)) AS other_collected "
    "FROM beside GROUP BY issuer, recommended_psp"
)


def _alerts_per_day(statement: str, day: str, fired: str) -> str:
    return f"(SELECT CAST({day} AS DATE) AS day, count(*) AS n FROM ({statement}) WHERE {fired} GROUP BY 1)"


DAILY_OPERATOR_DASHBOARD_SQL = _with(
    "SELECT d.*, CAST(coalesce(w.wasted_retries, 0) AS BIGINT) AS wasted_retries, c.drop_pts AS cron_drop_pts, "
    "CAST(coalesce(r.n, 0) AS BIGINT) AS rate_alerts, CAST(coalesce(i.n, 0) AS BIGINT) AS issuer_alerts, "
    "CAST(coalesce(v.n, 0) AS BIGINT) AS concentration_alerts, CAST(coalesce(h.n, 0) AS BIGINT) AS surge_alerts FROM ("
    "SELECT event_date AS day, CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT installment_id) AS BIGINT) AS installments, "
    "CAST(count(DISTINCT installment_id) FILTER (WHERE is_approved = 1) AS BIGINT) AS collected, "
    f"{_ratio('count(DISTINCT installment_id) FILTER (WHERE is_approved = 1)', 'count(DISTINCT installment_id)')} AS installment_rate, "
    f"CAST(count_if({_hard('error_message')}) AS BIGINT) AS hard_declines, "
    f"{_ratio(chr(39).join(['count_if(payment_processor = ', 'psp-c', ')']), 'count(*)')} AS psp_c_share "
    "FROM term WHERE event_time IS NOT NULL GROUP BY 1) d "
    f"LEFT JOIN ({RETRY_WASTE_SQL}) w ON w.day = d.day LEFT JOIN ({CRON_COLLECTION_TREND_SQL}) c ON c.day = d.day "
    f"LEFT JOIN {_alerts_per_day(PROCESSOR_RATE_ALERTS_SQL, 'window_start', 'alert')} r ON r.day = d.day "
    f"LEFT JOIN {_alerts_per_day(ISSUER_RATE_ANOMALIES_SQL, 'day', 'anomaly')} i ON i.day = d.day "
    f"LEFT JOIN {_alerts_per_day(VOLUME_SHARE_ALERTS_SQL, 'window_start', 'over_90')} v ON v.day = d.day "
    f"LEFT JOIN {_alerts_per_day(HARD_DECLINE_SURGE_SQL, 'window_start', 'alert')} h ON h.day = d.day"
)

# ---- streams: the batch result cut at the final watermark ------------------------

_CUTOFF = "(SELECT max(event_time) - INTERVAL 2 HOUR FROM clean)"
DELTA_MARGIN_STREAM_SQL = _with(f"SELECT * FROM ({_MARGIN}) WHERE window_start + INTERVAL 4 HOUR <= {_CUTOFF}")
RATE_REFRESH_STREAM_SQL = _with(
    f"SELECT date_trunc('hour', event_time) AS window_start, {_clean('issuer')} AS issuer, payment_processor AS psp, "
    "CAST(count(*) AS BIGINT) AS attempts, CAST(sum(is_approved) AS BIGINT) AS approvals FROM eterm "
    f"WHERE event_time IS NOT NULL AND {_clean('issuer')} IS NOT NULL AND payment_processor IS NOT NULL "
    f"AND date_trunc('hour', event_time) + INTERVAL 1 HOUR <= {_CUTOFF} GROUP BY 1, 2, 3"
)

ORACLE_SQL = {
    "ingest_payment_events": INGEST_PAYMENT_EVENTS_SQL,
    "ingest_card_bins": INGEST_CARD_BINS_SQL,
    "ingest_loans": INGEST_LOANS_SQL,
    "source_row_counts": SOURCE_ROW_COUNTS_SQL,
    "clean_strings": CLEAN_STRINGS_SQL,
    "parse_event_time": PARSE_EVENT_TIME_SQL,
    "card_events": CARD_EVENTS_SQL,
    "flag_outcomes": FLAG_OUTCOMES_SQL,
    "terminal_attempts": TERMINAL_ATTEMPTS_SQL,
    "flag_cron_gateway_or_hour": FLAG_CRON_GATEWAY_OR_HOUR_SQL,
    "flag_cron_gateway": FLAG_CRON_GATEWAY_SQL,
    "amount_tiers": AMOUNT_TIERS_SQL,
    "hour_buckets": HOUR_BUCKETS_SQL,
    "enrich_with_bins": ENRICH_WITH_BINS_SQL,
    "high_volume_issuer_attempts": HIGH_VOLUME_ISSUER_ATTEMPTS_SQL,
    "approval_by": APPROVAL_BY_SQL,
    "card_share": CARD_SHARE_SQL,
    "cron_share": CRON_SHARE_SQL,
    "installment_outcomes": INSTALLMENT_OUTCOMES_SQL,
    "attempt_approval_rate": ATTEMPT_APPROVAL_RATE_SQL,
    "installment_approval_rate": INSTALLMENT_APPROVAL_RATE_SQL,
    "approval_by_processor": APPROVAL_BY_PROCESSOR_SQL,
    "approval_by_gateway": APPROVAL_BY_GATEWAY_SQL,
    "approval_by_issuer": APPROVAL_BY_ISSUER_SQL,
    "approval_by_amount_tier": APPROVAL_BY_AMOUNT_TIER_SQL,
    "approval_by_hour_bucket": APPROVAL_BY_HOUR_BUCKET_SQL,
    "approval_by_processor_gateway": APPROVAL_BY_PROCESSOR_GATEWAY_SQL,
    "bin_match_rate": BIN_MATCH_RATE_SQL,
    "approval_by_processor_funding": APPROVAL_BY_PROCESSOR_FUNDING_SQL,
    "funding_pivot": FUNDING_PIVOT_SQL,
    "volume_concentration": VOLUME_CONCENTRATION_SQL,
    "approval_by_processor_funding_tier": APPROVAL_BY_PROCESSOR_FUNDING_TIER_SQL,
    "approval_by_processor_cron_funding": APPROVAL_BY_PROCESSOR_CRON_FUNDING_SQL,
    "issuer_processor_matrix": ISSUER_PROCESSOR_MATRIX_SQL,
    "best_processor_by_issuer": BEST_PROCESSOR_BY_ISSUER_SQL,
    "issuer_cron_hour_cut": ISSUER_CRON_HOUR_CUT_SQL,
    "cron_gap_by_issuer_processor": CRON_GAP_BY_ISSUER_PROCESSOR_SQL,
    "decline_reasons_by_funding": DECLINE_REASONS_BY_FUNDING_SQL,
    "top_issuers": TOP_ISSUERS_SQL,
    "top_failure_reasons": TOP_FAILURE_REASONS_SQL,
    "number_attempts": NUMBER_ATTEMPTS_SQL,
    "approval_by_attempt": APPROVAL_BY_ATTEMPT_SQL,
    "retry_interval_approval": RETRY_INTERVAL_APPROVAL_SQL,
    "installment_time_to_collect": INSTALLMENT_TIME_TO_COLLECT_SQL,
    "next_attempt_outcome": NEXT_ATTEMPT_OUTCOME_SQL,
    "error_recovery": ERROR_RECOVERY_SQL,
    "flag_processor_switch": FLAG_PROCESSOR_SWITCH_SQL,
    "processor_switch_effect": PROCESSOR_SWITCH_EFFECT_SQL,
    "processor_switch_by_error": PROCESSOR_SWITCH_BY_ERROR_SQL,
    "transactions_from_events": TRANSACTIONS_FROM_EVENTS_SQL,
    "normalize_transactions": NORMALIZE_TRANSACTIONS_SQL,
    "flag_hard_declines": FLAG_HARD_DECLINES_SQL,
    "apply_retry_caps": APPLY_RETRY_CAPS_SQL,
    "quote_fees": QUOTE_FEES_SQL,
    "score_candidates": SCORE_CANDIDATES_SQL,
    "rank_processors": RANK_PROCESSORS_SQL,
    "apply_guardrail": APPLY_GUARDRAIL_SQL,
    "apply_cron_order": APPLY_CRON_ORDER_SQL,
    "expected_outcome": EXPECTED_OUTCOME_SQL,
    "route_transactions": ROUTE_TRANSACTIONS_SQL,
    "gate_trace": GATE_TRACE_SQL,
    "decision_reasons": DECISION_REASONS_SQL,
    "learn_policy": LEARN_POLICY_SQL,
    "replay_routing_on_events": REPLAY_ROUTING_ON_EVENTS_SQL,
    "processor_rate_alerts": PROCESSOR_RATE_ALERTS_SQL,
    "issuer_rate_anomalies": ISSUER_RATE_ANOMALIES_SQL,
    "volume_share_alerts": VOLUME_SHARE_ALERTS_SQL,
    "hard_decline_surge": HARD_DECLINE_SURGE_SQL,
    "retry_waste": RETRY_WASTE_SQL,
    "cron_collection_trend": CRON_COLLECTION_TREND_SQL,
    "retry_depth_distribution": RETRY_DEPTH_DISTRIBUTION_SQL,
    "unknown_issuer_rate": UNKNOWN_ISSUER_RATE_SQL,
    "delta_margin": DELTA_MARGIN_SQL,
    "channel_switch_candidates": CHANNEL_SWITCH_CANDIDATES_SQL,
    "data_quality_profile": DATA_QUALITY_PROFILE_SQL,
    "bin_conflicts": BIN_CONFLICTS_SQL,
    "merge_event_exports": MERGE_EVENT_EXPORTS_SQL,
    "next_attempt_plan": NEXT_ATTEMPT_PLAN_SQL,
    "routing_backtest": ROUTING_BACKTEST_SQL,
    "daily_operator_dashboard": DAILY_OPERATOR_DASHBOARD_SQL,
    "retry_waste_cost": RETRY_WASTE_COST_SQL,
}
