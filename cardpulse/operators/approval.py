"""Approval-rate cuts over terminal card attempts.

A cut groups terminal attempts by its keys (null is a group of its own) and
returns attempts, approvals and a rate. Every cut is a partial aggregation
on the map side followed by one exchange on the cut keys, so a key that holds
half of the traffic (one processor, one issuer) costs no more than any other.
Results are tiny; the ordering steps run on aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions import clean_text, money_sum, pct, ratio, rounded_pct
from cardpulse.operators.prepare import high_volume_issuer_attempts, lookup_join

# Processors of the issuer-by-processor matrix, one rate column each.
MATRIX_PROCESSORS = ["psp-c", "psp-o", "psp-e", "psp-d"]

# Funding types of the wide processor-by-funding table.
PIVOT_FUNDING_TYPES = ["credit", "debit", "prepaid"]


def _counts():
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum("is_approved"), F.lit(0)).cast("bigint").alias("approvals"),
    ]


def approval_by(term: DataFrame, keys: Sequence[str] = ("payment_type",)) -> DataFrame:
    """Attempts, approvals and unrounded rate per group, highest rate first."""
    keys = list(keys)
    out = term.groupBy(*keys).agg(*_counts())
    out = out.withColumn("approval_rate", ratio(F.col("approvals"), F.col("attempts")))
    order = [F.col("approval_rate").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return out.orderBy(*order)


def approval_pct_by(term: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A cut whose rate is ``ar``: a percentage rounded to one decimal."""
    keys = list(keys)
    out = term.groupBy(*keys).agg(*_counts())
    out = out.withColumn("ar", rounded_pct(F.col("approvals"), F.col("attempts")))
    return out.orderBy(F.col("ar").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def card_share(clean: DataFrame) -> DataFrame:
    """Count and percentage of card rows among all cleaned events."""
    out = clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("payment_method") == "card").alias("card_rows"),
    )
    return out.withColumn("card_pct", pct(F.col("card_rows"), F.col("total_rows")))


def cron_share(card: DataFrame) -> DataFrame:
    """Share of all card rows flagged by the broad cron flag."""
    out = card.agg(
        F.count_if(F.col("is_cron_broad")).alias("cron_rows"),
        F.count(F.lit(1)).alias("card_rows"),
    )
    return out.withColumn("cron_pct", pct(F.col("cron_rows"), F.col("card_rows")))


def installment_outcomes(term: DataFrame) -> DataFrame:
    """One row per installment: attempts, collected flag, first known amount."""
    amount = F.col("installment_amount")
    seq_order = F.struct(F.col("event_time").isNull(), F.col("event_time"), F.col("event_id"))
    return (
        term.where(F.col("installment_id").isNotNull())
        .groupBy("installment_id")
        .agg(
            F.count("event_id").alias("attempts"),
            F.max("is_approved").cast("int").alias("any_approved"),
            F.min_by(amount, F.when(amount.isNotNull(), seq_order)).alias("amount"),
        )
    )


def attempt_approval_rate(card: DataFrame) -> DataFrame:
    """Headline rate over all card rows, and over terminal rows only."""
    out = card.agg(
        F.count(F.lit(1)).alias("card_rows"),
        F.count_if(F.col("is_terminal")).alias("terminal_rows"),
        F.coalesce(F.sum("is_approved"), F.lit(0)).cast("bigint").alias("approvals"),
    )
    return out.withColumns(
        {
            "rate_all_rows": ratio(F.col("approvals"), F.col("card_rows")),
            "rate_terminal": ratio(F.col("approvals"), F.col("terminal_rows")),
        }
    )


def installment_approval_rate(outcomes: DataFrame) -> DataFrame:
    out = outcomes.agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_if(F.col("any_approved") == 1).alias("collected"),
    )
    return out.withColumn("installment_rate", ratio(F.col("collected"), F.col("installments")))


def bin_match_rate(enriched_card: DataFrame) -> DataFrame:
    """Percentage of enriched card rows that carry a funding type."""
    out = enriched_card.agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count("card_funding_type").alias("with_funding"),
    )
    return out.withColumn("match_pct", pct(F.col("with_funding"), F.col("enriched_rows")))


def funding_pivot(processor_funding: DataFrame, funding_types: Sequence[str] = PIVOT_FUNDING_TYPES) -> DataFrame:
    """Processor-by-funding cut in wide form, one row per processor.

    Written as conditional aggregation over the (already tiny) cut so the
    output schema is fixed and no extra job discovers pivot values.
    """
    cells = processor_funding.where(
        F.col("payment_processor").isNotNull() & F.col("card_funding_type").isin(*funding_types)
    )
    aggs = []
    for ft in funding_types:
        aggs.append(F.max(F.when(F.col("card_funding_type") == ft, F.col("ar"))).alias(f"ar_{ft}"))
    for ft in funding_types:
        aggs.append(F.max(F.when(F.col("card_funding_type") == ft, F.col("attempts"))).alias(f"attempts_{ft}"))
    return cells.groupBy("payment_processor").agg(*aggs).orderBy("payment_processor")


def volume_concentration(term: DataFrame) -> DataFrame:
    """Per processor: volume, amounts, shares of all attempts and approvals."""
    amount = F.col("installment_amount")
    per = term.groupBy("payment_processor").agg(
        *_counts(),
        money_sum(amount).alias("total_amount"),
        money_sum(F.when(F.col("is_approved") == 1, amount)).alias("approved_amount"),
    )
    everything = Window.partitionBy()
    out = per.withColumns(
        {
            "share_of_attempts": rounded_pct(F.col("attempts"), F.sum("attempts").over(everything)),
            "share_of_approvals": rounded_pct(F.col("approvals"), F.sum("approvals").over(everything)),
            "ar": rounded_pct(F.col("approvals"), F.col("attempts")),
        }
    )
    return out.orderBy(F.col("attempts").desc(), F.col("payment_processor").asc_nulls_last())


def credit_debit_only(enriched_term: DataFrame) -> DataFrame:
    return enriched_term.where(F.col("card_funding_type").isin("credit", "debit"))


def issuer_processor_matrix(
    enriched_term: DataFrame, min_attempts: int = 1000, processors: Sequence[str] = MATRIX_PROCESSORS
) -> DataFrame:
    """One row per issuer with ``min_attempts``: ``ar`` per processor and total attempts.

    The threshold applies to the totals, so attempts are only aggregated.
    """
    psp = F.col("payment_processor")
    aggs = [F.count(F.lit(1)).alias("total_attempts")]
    for p in processors:
        name = p.replace("-", "_")
        aggs.append(F.count_if(psp == p).alias(f"_n_{name}"))
        aggs.append(F.sum(F.when(psp == p, F.col("is_approved"))).alias(f"_a_{name}"))
    per = enriched_term.where(F.col("issuer").isNotNull()).groupBy("issuer").agg(*aggs)
    per = per.where(F.col("total_attempts") >= min_attempts)
    cols = [F.col("issuer")]
    for p in processors:
        name = p.replace("-", "_")
        cols.append(rounded_pct(F.col(f"_a_{name}"), F.nullif(F.col(f"_n_{name}"), F.lit(0))).alias(f"ar_{name}"))
    cols.append(F.col("total_attempts"))
    return per.select(*cols).orderBy(F.col("total_attempts").desc(), F.col("issuer").asc_nulls_last())


def issuer_processor_cells(enriched_term: DataFrame, min_attempts: int = 1000) -> DataFrame:
    """Long form of the matrix: unrounded rate per issuer and known processor.

    Issuer totals include attempts without a processor; they are summed over
    the aggregated cells.
    """
    cells = enriched_term.where(F.col("issuer").isNotNull()).groupBy("issuer", "payment_processor").agg(*_counts())
    total = F.sum("attempts").over(Window.partitionBy("issuer"))
    return (
        cells.withColumn("_total", total)
        .where((F.col("_total") >= min_attempts) & F.col("payment_processor").isNotNull())
        .drop("_total")
        .withColumn("rate", ratio(F.col("approvals"), F.col("attempts")))
    )


def best_processor_by_issuer(enriched_term: DataFrame, tie_order: DataFrame, min_attempts: int = 1000) -> DataFrame:
    """Best processor per issuer and the best-minus-worst spread in points.

    ``tie_order`` maps ``psp`` to its rank on equal rates (lower wins);
    processors missing from it rank last.
    """
    ranks = tie_order.select(F.col("psp").alias("_tie_psp"), "tie_order")
    cells = lookup_join(issuer_processor_cells(enriched_term, min_attempts), ranks, "payment_processor", "_tie_psp").drop("_tie_psp")
    rank = F.struct(
        (-F.col("rate")).alias("r"),
        F.coalesce(F.col("tie_order"), F.lit(2**31 - 1)).alias("t"),
        F.col("payment_processor").alias("p"),
    )
    out = cells.groupBy("issuer").agg(
        F.min_by("payment_processor", rank).alias("best_psp"),
        F.max("rate").alias("best_rate"),
        F.min("rate").alias("worst_rate"),
        F.count(F.lit(1)).cast("int").alias("cells"),
    )
    out = out.withColumn("spread_pts", F.lit(100.0) * (F.col("best_rate") - F.col("worst_rate")))
    return out.select("issuer", "best_psp", "best_rate", "worst_rate", "spread_pts", "cells").orderBy("issuer")


def top_by_rate(cut: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` groups with the highest rate; ties by key, nulls last."""
    return cut.orderBy(F.col("approval_rate").desc(), F.col(key).asc_nulls_last()).limit(n)


def top_failure_reasons(term: DataFrame, gateway: str = "admin-dashboard-nextpayment", n: int = 15) -> DataFrame:
    """Most frequent cleaned messages among one gateway's failures."""
    failures = term.where(
        (F.col("collection_gateway") == gateway)
        & (F.col("payment_status") == "failed")
        & F.col("error_message").isNotNull()
    )
    counted = failures.groupBy("error_message").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.orderBy(F.col("occurrences").desc(), F.col("error_message").asc()).limit(n)


__all__ = [
    "MATRIX_PROCESSORS",
    "PIVOT_FUNDING_TYPES",
    "approval_by",
    "approval_pct_by",
    "attempt_approval_rate",
    "best_processor_by_issuer",
    "bin_match_rate",
    "card_share",
    "credit_debit_only",
    "cron_gap_by_issuer_processor",
    "cron_share",
    "decline_reasons_by_funding",
    "funding_pivot",
    "high_volume_issuer_attempts",
    "installment_approval_rate",
    "installment_outcomes",
    "issuer_cron_hour_cut",
    "issuer_processor_cells",
    "issuer_processor_matrix",
    "top_by_rate",
    "top_failure_reasons",
    "volume_concentration",
]


def issuer_cron_hour_cut(enriched_term: DataFrame) -> DataFrame:
    """Approval by issuer, gateway cron flag and six-hour UTC bucket.

    Issuer names are trimmed and lower-cased so one bank's spellings form one
    group; attempts without a known issuer form the null issuer. Shows
    whether batch collection at a given time of day fails for particular
    issuers rather than for all of them.
    """
    rows = enriched_term.withColumn("issuer", clean_text("issuer"))
    return approval_pct_by(rows, ["issuer", "is_cron_gateway", "hour_bucket"])


def cron_gap_by_issuer_processor(enriched_term: DataFrame) -> DataFrame:
    """Batch against user-present approval per issuer and processor.

    For each trimmed lower-case issuer and processor (both known): attempts,
    approvals and ``ar`` of cron-gateway attempts and of all others, and
    ``gap_pts``, cron minus other in points (null when either side has no
    attempts). A processor that fails an issuer only in batch runs shows a
    large negative gap there, which is the evidence for leaving it out of
    that issuer's batch collection. One aggregation; no join.
    """
    cron = F.col("is_cron_gateway")
    rows = enriched_term.withColumn("issuer", clean_text("issuer")).where(
        F.col("issuer").isNotNull() & F.col("payment_processor").isNotNull()
    )
    out = rows.groupBy("issuer", F.col("payment_processor").alias("psp")).agg(
        F.count_if(cron).alias("cron_attempts"),
        F.coalesce(F.sum(F.when(cron, F.col("is_approved"))), F.lit(0)).cast("bigint").alias("cron_approvals"),
        F.count_if(~cron).alias("other_attempts"),
        F.coalesce(F.sum(F.when(~cron, F.col("is_approved"))), F.lit(0)).cast("bigint").alias("other_approvals"),
    )
    out = out.withColumns(
        {
            "cron_ar": rounded_pct(F.col("cron_approvals"), F.col("cron_attempts")),
            "other_ar": rounded_pct(F.col("other_approvals"), F.col("other_attempts")),
        }
    )
    out = out.withColumn("gap_pts", F.col("cron_ar") - F.col("other_ar"))
    return out.select(
        "issuer", "psp", "cron_attempts", "cron_approvals", "cron_ar",
        "other_attempts", "other_approvals", "other_ar", "gap_pts",
    ).orderBy("issuer", "psp")


def decline_reasons_by_funding(enriched_term: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent failure messages per processor and funding type.

    Per (processor, funding type) cell, null keys included: each cleaned
    message's ``occurrences`` among failed attempts, its ``share`` of all
    the cell's failures (messages or not) and its ``rank`` (most frequent
    first, ties by message). Shows whether a processor's weakness on one
    funding type comes from a single decline reason.

    Distinct messages are unbounded (long raw responses are often unique),
    so the ranking is a row-number filter, which Spark limits per map task
    before the shuffle: a cell sends at most ``n`` rows per task, however
    many messages it has. Cell totals are aggregated apart and joined to
    the kept rows only.
    """
    cell = ["payment_processor", "card_funding_type"]
    failed = enriched_term.where(F.col("payment_status") == "failed")
    counted = (
        failed.where(F.col("error_message").isNotNull())
        .groupBy(*cell, "error_message")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    order = Window.partitionBy(*cell).orderBy(F.col("occurrences").desc(), F.col("error_message").asc())
    top = counted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    totals = failed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_failures"))
    joined = top.join(
        totals.withColumnsRenamed({"payment_processor": "_p", "card_funding_type": "_f"}),
        F.col("payment_processor").eqNullSafe(F.col("_p")) & F.col("card_funding_type").eqNullSafe(F.col("_f")),
        "left",
    )
    return joined.select(
        *cell, "error_message", "occurrences", ratio(F.col("occurrences"), F.col("_failures")).alias("share"), "rank"
    ).orderBy(F.col("payment_processor").asc_nulls_last(), F.col("card_funding_type").asc_nulls_last(), "rank")
