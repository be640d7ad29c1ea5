"""Learning the routing policy from the attempt history.

The router's issuer-by-processor rates, processor priors and traffic shares
are measured here instead of being typed in. Every figure is a grouped
aggregation with map-side combine; the outputs are one row per issuer and
processor, small enough to replace the policy tables directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions import ratio, round3
from cardpulse.operators.approval import issuer_processor_cells
from cardpulse.operators.prepare import normalized_issuer


def processor_priors(term: DataFrame) -> DataFrame:
    """Per processor over all terminal attempts: approval rate and share."""
    per = (
        term.where(F.col("payment_processor").isNotNull())
        .groupBy(F.col("payment_processor").alias("psp"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("is_approved").alias("_a"))
    )
    # One row per processor, so the share's total is a window over a few rows.
    total = F.sum("_n").over(Window.partitionBy())
    return per.select(
        "psp",
        ratio(F.col("_a"), F.col("_n")).alias("prior_rate"),
        ratio(F.col("_n"), total).alias("traffic_share"),
    )


def learn_policy(enriched_term: DataFrame, term: DataFrame, min_attempts: int = 1000) -> DataFrame:
    """Issuer-by-processor rates with processor priors and traffic shares.

    ``enriched_term`` is terminal attempts joined to the BIN dimension;
    ``term`` is the same attempts without the join, each counted once, for
    the processor-wide figures.
    """
    named = enriched_term.withColumn("issuer", normalized_issuer("issuer"))
    cells = issuer_processor_cells(named, min_attempts).select("issuer", F.col("payment_processor").alias("psp"), "rate")
    # One row per processor on the right; adaptive execution broadcasts it
    # once its size is known at run time.
    out = cells.join(processor_priors(term), "psp", "left")
    return out.select(
        "issuer",
        "psp",
        round3(F.col("rate")).alias("rate"),
        round3(F.col("prior_rate")).alias("prior_rate"),
        round3(F.col("traffic_share")).alias("traffic_share"),
    ).orderBy("issuer", "psp")
