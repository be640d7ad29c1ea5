"""Readers for the payment tables.

Every reader selects columns by name and casts them explicitly, so files with
extra columns or a different column order load the same way. Parquet is the
default; CSV exports are read as text (no schema inference) and then cast.
A column the file lacks is added as null of its declared type, since the raw
exports do not always carry every field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of each source: (column, Spark SQL type).
PAYMENT_EVENTS_SCHEMA = [
    ("event_id", "bigint"),
    ("installment_id", "bigint"),
    ("event_timestamp", "string"),
    ("payment_status", "string"),
    ("payment_processor", "string"),
    ("payment_type", "string"),
    ("payment_method", "string"),
    ("collection_gateway", "string"),
    ("error_message", "string"),
    ("error_code", "string"),
    ("installment_amount", "decimal(18,2)"),
    ("bin", "string"),
]
CARD_BINS_SCHEMA = [
    ("card_bin", "string"),
    ("card_bank_normalized", "string"),
    ("card_funding_type", "string"),
    ("card_type", "string"),
    ("card_brand", "string"),
]
LOANS_SCHEMA = [
    ("loan_id", "bigint"),
    ("customer_id", "bigint"),
    ("merchant_id", "bigint"),
    ("total_amount", "decimal(18,2)"),
    ("installments", "int"),
    ("status", "string"),
    ("created_at", "timestamp"),
]
TRANSACTIONS_SCHEMA = [
    ("tx_id", "bigint"),
    ("amount", "decimal(18,2)"),
    ("issuer", "string"),
    ("funding_type", "string"),
    ("gateway", "string"),
    ("is_cron", "boolean"),
    ("error_message", "string"),
    ("attempt_number", "int"),
]
PROCESSOR_POLICY_SCHEMA = [
    ("psp", "string"),
    ("fee", "double"),
    ("prior_rate", "double"),
    ("tie_order", "int"),
    ("cron_order", "int"),
    ("traffic_share", "double"),
]
ISSUER_MATRIX_SCHEMA = [
    ("issuer", "string"),
    ("psp", "string"),
    ("rate", "double"),
    ("low_approval", "boolean"),
]
ROUTING_SCENARIOS_SCHEMA = [
    ("scenario_id", "int"),
    ("scenario_kind", "string"),
    ("knob", "double"),
    ("guardrail", "double"),
    ("fee_psp", "string"),
    ("fee_delta", "double"),
    ("outage_psp", "string"),
]

# Tokens a CSV export uses for a missing value.
DEFAULT_NULL_TOKENS = ["", "NA", "NaN", "nan", "null", "NULL", "None"]


def schema_ddl(schema: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {typ}" for name, typ in schema)


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], lenient: bool = False) -> DataFrame:
    """Select the declared columns by name, casting each to its type.

    With ``lenient`` (text sources) a value that does not parse as its type
    becomes null instead of failing the job.
    """
    present = set(df.columns)
    types = dict(df.dtypes)
    cols = []
    for name, typ in schema:
        if name in present:
            src = df[name]
            if types[name] != typ:
                src = src.try_cast(typ) if lenient else src.cast(typ)
            cols.append(src.alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    path: str,
    schema: Sequence[tuple[str, str]],
    fmt: str = "parquet",
    null_tokens: Sequence[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read one source table in Parquet or CSV and conform it to its schema.

    ``multi_line`` lets a quoted CSV field span lines; a file is then read by
    one task, so exports known to hold no line breaks can pass False to let
    Spark split large files.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        # Quotes are escaped by doubling and a quoted field may span lines,
        # as in the exports; long processor responses contain both.
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .csv(path)
        )
        tokens = list(DEFAULT_NULL_TOKENS if null_tokens is None else null_tokens)
        if tokens:
            raw = raw.select(
                *[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns]
            )
        raw = raw.select(*[F.col(f"`{c}`").alias(c.strip()) for c in raw.columns])
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return conform(raw, schema, lenient=fmt == "csv")


def read_payment_events(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    return read_table(spark, path, PAYMENT_EVENTS_SCHEMA, fmt, **kw)


def read_card_bins(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    return read_table(spark, path, CARD_BINS_SCHEMA, fmt, **kw)


def read_loans(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    return read_table(spark, path, LOANS_SCHEMA, fmt, **kw)


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    return read_table(spark, path, TRANSACTIONS_SCHEMA, fmt, **kw)


def read_processor_policy(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    return read_table(spark, path, PROCESSOR_POLICY_SCHEMA, fmt, **kw)


def read_issuer_matrix(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    return read_table(spark, path, ISSUER_MATRIX_SCHEMA, fmt, **kw)


def read_routing_scenarios(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    return read_table(spark, path, ROUTING_SCENARIOS_SCHEMA, fmt, **kw)


def source_row_counts(events: DataFrame, loans: DataFrame, bins: DataFrame) -> DataFrame:
    """One row count per source table; every row counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("source"), F.col("n"))
        for name, df in (("payment_events", events), ("loans", loans), ("card_bins", bins))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
