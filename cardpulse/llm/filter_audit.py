"""What each of several filters removes, in every order in which they could run.

A document is described by the filters it fails. In a given order the first of
these removes it. Orders are numbered lexicographically, so all orders that begin
alike have consecutive numbers (their Lehmer ranks). For a set of failed filters,
each way to reach one of them is such a beginning, hence one interval of numbers.
Counts are added at the start of an interval and subtracted at its end. A running
sum over the orders then gives what is removed in each of them at each step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.common import pieces, read_documents, texts

FILTERS = "ABCDE"
UPPER = bytes(range(65, 91))


def removal_intervals(filters: int) -> np.ndarray:
    """Rows of failed filters (as bits), step from 0, first order and the one after the last."""
    rows = []

    def extend(used: int, first: int, step: int) -> None:
        width = factorial(filters - step - 1)
        for place, at in enumerate(k for k in range(filters) if not used >> k & 1):
            start = first + place * width
            rows.extend((failed, step, start, start + width) for failed in range(1 << filters) if failed >> at & 1 and not failed & used)
            if step + 1 < filters:
                extend(used | 1 << at, start, step + 1)

    extend(0, 0, 0)
    return np.array(rows).T


def all_orders(part: str, failed: np.ndarray, counts: np.ndarray, names: str) -> pd.DataFrame:
    """The effect of every step of every order on one part of the documents.

    ``counts`` has a row for each set of failed filters: documents, and those
    labelled good and toxic.
    """
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    totals = np.zeros((1 << n, 3), dtype=np.int64)
    np.add.at(totals, failed, counts)
    sets, steps, start, end = removal_intervals(n)
    edges = np.zeros((len(orders) + 1, n, 3), dtype=np.int64)
    np.add.at(edges, (start, steps), totals[sets])
    np.add.at(edges, (end, steps), -totals[sets])
    gone = edges.cumsum(axis=0)[:-1]
    removed = gone[:, :, 0]
    failing = np.array([totals[np.arange(1 << n) >> k & 1 == 1, 0].sum() for k in range(n)])
    alone = totals[1 << np.arange(n), 0]
    credit = np.zeros(n, dtype=np.int64)
    np.add.at(credit, orders, removed)
    return pd.DataFrame(
        {
            "part": part,
            "filter_order": np.repeat(["".join(names[k] for k in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (totals[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": gone[:, :, 1].ravel(),
            "toxic_lost": gone[:, :, 2].ravel(),
            "shapley": credit[orders].ravel(),
        }
    )


def text_failures(text: str) -> int:
    """Which of the filters A to D a text fails, as bits."""
    words, distinct, capitals = 0, set(), 0
    for piece in pieces(text):
        raw = piece.encode("utf-8", "surrogatepass")
        found = raw.split()
        words += len(found)
        distinct.update(found)
        capitals += len(raw) - len(raw.translate(None, UPPER))
    tests = (words < 200, 100 * len(distinct) < 50 * words, 100 * capitals > 2 * len(text), any(c in text for c in "#$%&*|"))
    return sum(1 << k for k, fails in enumerate(tests) if fails)


def failures(docs: DataFrame) -> DataFrame:
    """Per document: part, failed (bits, without those of copies), and a digest of its text."""

    def checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [text or "" for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "failed": [text_failures(text) for text in whole],
                    "digest": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest() for text in whole],
                }
            )

    kind = dict(docs.dtypes)["doc_id"]
    rows = texts(docs, F.coalesce("source", F.lit("")).alias("part"))
    return rows.mapInPandas(checked, f"doc_id {kind}, part string, failed int, digest binary")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones, by part and failed filters, copies marked.

    Copies are counted before they meet, so that a text with very many copies is
    one row for each part, not one for each document.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    sums = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    marked = failures(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).withColumn("n", F.lit(1))
    same = marked.groupBy("digest", "failed", "part", "doc_id").agg(*sums)
    first = F.min(F.struct("doc_id", "n", "good", "toxic")).alias("first")
    same = same.groupBy("digest", "failed", "part").agg(*sums, first)
    lowest = F.min("first.doc_id").over(Window.partitionBy("digest")) == F.col("first.doc_id")
    whole = F.struct("failed", "n", "good", "toxic")
    copy = F.col("failed").bitwiseOR(F.lit(1 << FILTERS.index("E"))).alias("failed")
    later = F.struct(copy, *[(F.col(c) - F.col(f"first.{c}")).alias(c) for c in ("n", "good", "toxic")])
    rows = same.withColumn("lowest", lowest).select(
        "part",
        F.inline(
            F.when(F.col("lowest"), F.array(F.struct("failed", "first.n", "first.good", "first.toxic"), later)).otherwise(
                F.array(whole.withField("failed", copy))
            )
        ),
    )
    return rows.groupBy("part", "failed").agg(*sums)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The five filters in all their orders: a row for each part, order and step.

    A: under 200 words. B: under half of the words distinct. C: over 2 % capital
    letters. D: any of ``#$%&*|``. E: the text of a smaller doc_id. Parts are the
    values of ``source``; null counts as an empty one, as does a null text. Rows
    that repeat a doc_id are counted one by one, and are no copies of each other.
    A document with several labels is good or toxic if one of them says so. No
    documents give no rows.
    """

    def orders(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return all_orders(key[0], rows["failed"].to_numpy(), rows[["n", "good", "toxic"]].to_numpy(), FILTERS)

    numbers = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    counts = failure_counts(docs, labels)
    return counts.groupBy("part").applyInPandas(orders, f"part string, filter_order string, step int, {numbers}")


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in all 120 orders."""
    return filter_interactions(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
