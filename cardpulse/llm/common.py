"""Helpers the text operators share.

Every operator reads ``doc_id`` and ``text`` by name, so other columns of the
input, whatever they are called, never matter. A row without a ``doc_id``
cannot be reported on and is left out.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.sources.tables import shared_work_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns an operator works on, without rows that have no id."""
    return docs.select("doc_id", "text", *columns).where(F.col("doc_id").isNotNull())


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    Later steps then depend on stored files instead of on the tasks that made
    them, so a lost executor costs a re-read.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/cardpulse-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, stratum: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df``, spread over the values of ``stratum``.

    Rows are chosen by a hash of ``doc_id``, so a retried task chooses the same
    ones. Each value gets an equal share of the limit; one with fewer rows
    keeps all of them. Only the thousand commonest values are considered.
    """
    sizes = df.groupBy(stratum).count().orderBy(F.desc("count"), stratum).limit(1000).collect()
    if not sizes:
        return df.limit(0)
    share = max(1, limit // len(sizes))
    steps = 1_000_000
    rates = [(F.lit(row[0]), F.lit(min(steps, int(steps * share / row[1]) + 1))) for row in sizes]
    rate = F.element_at(F.create_map(*[x for pair in rates for x in pair]), F.col(stratum))
    return df.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(steps)) < rate)


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a text before ASCII white space into parts of about ``size`` characters.

    No word is cut, so work on the parts needs memory for one of them only.
    """
    start, space = 0, re.compile(r"[\x20\x09-\x0D]")
    while start < len(text):
        found = space.search(text, start + size) if start + size < len(text) else None
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when full."""

    def __init__(self, compute, limit: int = 500_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


K1, K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of 64-bit names."""
    x = a * K1
    x += b
    x ^= x >> np.uint64(32)
    x *= K2
    x ^= x >> np.uint64(29)
    return x
