"""The payment tables of one data folder, and the frames derived from them.

A folder holds one Parquet table per source: ``payment_events``,
``card_bins``, ``loans``, ``transactions``, ``processor_policy``,
``issuer_matrix`` and ``routing_scenarios``. Frames are built lazily; nothing
here triggers a job except the size checks of the small policy tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators.prepare import (
    card_events,
    clean_events,
    enrich_with_bins,
    prepare_bins,
    terminal_attempts,
    with_cron_flags,
    with_tiers,
)
from cardpulse.operators.routing import DEFAULT_GUARDRAIL, DEFAULT_KNOB, Policy, check_dials
from cardpulse.sources import (
    read_card_bins,
    read_issuer_matrix,
    read_loans,
    read_payment_events,
    read_processor_policy,
    read_routing_scenarios,
    read_transactions,
)


class PaymentData:
    """Readers and derived frames over one folder of payment tables."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt

    def path(self, table: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ".csv"
        return f"{self.data_dir}/{table}{suffix}"

    @cached_property
    def raw_events(self) -> DataFrame:
        return read_payment_events(self.spark, self.path("payment_events"), self.fmt)

    @cached_property
    def raw_bins(self) -> DataFrame:
        return read_card_bins(self.spark, self.path("card_bins"), self.fmt)

    @cached_property
    def loans(self) -> DataFrame:
        return read_loans(self.spark, self.path("loans"), self.fmt)

    @cached_property
    def transactions(self) -> DataFrame:
        return read_transactions(self.spark, self.path("transactions"), self.fmt)

    @cached_property
    def processor_policy(self) -> DataFrame:
        return read_processor_policy(self.spark, self.path("processor_policy"), self.fmt)

    @cached_property
    def issuer_matrix(self) -> DataFrame:
        return read_issuer_matrix(self.spark, self.path("issuer_matrix"), self.fmt)

    @cached_property
    def scenarios(self) -> DataFrame:
        return read_routing_scenarios(self.spark, self.path("routing_scenarios"), self.fmt)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_events(self.raw_events)

    @cached_property
    def bins(self) -> DataFrame:
        return prepare_bins(self.raw_bins)

    def card_from(self, clean: DataFrame) -> DataFrame:
        return with_tiers(with_cron_flags(card_events(clean)))

    @cached_property
    def card(self) -> DataFrame:
        return self.card_from(self.clean)

    @cached_property
    def term(self) -> DataFrame:
        return terminal_attempts(self.card)

    @cached_property
    def enriched_card(self) -> DataFrame:
        return enrich_with_bins(self.card, self.bins)

    @cached_property
    def enriched_term(self) -> DataFrame:
        return enrich_with_bins(self.term, self.bins)

    def policy(self, knob: float = DEFAULT_KNOB, guardrail: float = DEFAULT_GUARDRAIL) -> Policy:
        check_dials(knob, guardrail)
        return Policy.from_tables(self.processor_policy, self.issuer_matrix, knob, guardrail)
