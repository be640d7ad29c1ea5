"""The best matches of many vectors by inner product, exact.

Vectors are dealt to blocks. A block has one list per component, sorted by value.
All lists are read from both ends to the same depth, which grows by rounds: a query
needs the large values where it is positive and the small ones where it is negative.
A value not read yet is at best the last one read and at worst the last of the list.
This gives the most and the least that each vector can score. A query stops when few
vectors can still be among its best, and only these get their final scores. Bounds
depend on nothing but the depth, so those of many queries are one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 32_768
QUERIES = 4_096
# Queries that one matrix product serves.
TOGETHER = 128
SCALE = 256
# The share of each list that is read by the end of each round, before final scores of all.
DEPTHS = (0.5, 0.65)
# A query stops when this share of a block is left.
FEW = 0.2


class SortedLists:
    """Vectors of one block, as rows of whole numbers, with a sorted list per component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.values = np.sort(vectors, axis=0)

    def bounds(self, depth: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """What each vector has at most and at least, for positive and then negative components of queries."""
        high, low = self.values[-depth], self.values[depth - 1]
        most = np.hstack([np.maximum(self.vectors, high), np.minimum(self.vectors, low)])
        read = np.hstack([self.vectors >= high, self.vectors <= low])
        return most.astype(kind).T, np.where(read, most, np.hstack([self.values[0], self.values[-1]])).astype(kind).T

    def candidates(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query (by place) the places of all vectors that may be among its ``k`` best, ties included."""
        n, reach = len(self.vectors), np.abs(self.vectors).max(initial=0) * np.abs(queries).sum(axis=1).max(initial=0)
        # Sums of whole numbers are exact up to here.
        kind = np.float32 if reach < 2**24 else np.float64
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(kind)
        open_queries = np.arange(len(queries))
        for share in DEPTHS if 4 * k < FEW * n and reach < 2**53 else ():
            most, least = self.bounds(int(share * n), kind)
            unsettled = []
            for at in range(0, len(open_queries), TOGETHER):
                some = open_queries[at : at + TOGETHER]
                for place, low, high in zip(some, signed[some] @ least, signed[some] @ most):
                    # The final scores of a few with good bounds are a better floor than their bounds.
                    sure = np.argpartition(low, -4 * k)[-4 * k :]
                    left = np.nonzero(high >= np.partition(self.vectors[sure] @ queries[place], -k)[-k])[0]
                    if len(left) <= FEW * n:
                        yield place, left
                    else:
                        unsettled.append(place)
            open_queries = np.array(unsettled, dtype=np.int64)
        for place in open_queries:
            yield place, np.arange(n)

    def scores(self, query: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Final scores; those that do not fit in 64 bits are held to the nearest that does."""
        found = self.vectors[places]
        if np.abs(found).max(initial=0) * np.abs(query).sum() < 2**53:
            return (found @ query).astype(np.int64)
        exact = [sum(int(x) * int(y) for x, y in zip(vector, query)) for vector in found]
        return np.array([max(1 - 2**63, min(2**63 - 1, score)) for score in exact], dtype=np.int64)


def whole_vectors(column: pd.Series) -> np.ndarray:
    """Each component times 256, rounded down."""
    rows = np.array([np.asarray(v, dtype=np.float64) for v in column])
    return np.floor(SCALE * rows.reshape(len(column), -1))


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest scores of each query: query_id, rank from 1, vec_id, score.

    Both inputs have vec_id and embedding. A query is not matched with rows of its
    own vec_id. Ties go to the smaller vec_id. Rows without an id and vectors that
    are null or hold null, infinite or not-a-number components take no part, and
    only vectors of equal length are compared. Rows that repeat a vec_id are each
    matched; if a query's id repeats, its smallest vector is taken. With fewer
    than ``k`` others a query has fewer rows, and with none it has none.
    """
    spark = vectors.sparkSession
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad)
    )
    rows, asked = whole(vectors), whole(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-rows.count() // BLOCK))
    # Small inputs have few blocks; queries are then dealt to more parts to keep all cores busy.
    parts = max(1, -(-asked.count() // QUERIES), spark.sparkContext.defaultParallelism // blocks)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("embedding").alias("size")
    rows = rows.select("vec_id", "embedding", size, dealt(blocks).alias("block"), spread(parts).alias("part"))
    asked = asked.select("vec_id", "embedding", size, spread(blocks).alias("block"), dealt(parts).alias("part"))
    kind = dict(vectors.dtypes)["vec_id"]

    def matched(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(left) and len(right):
            lists, ids = SortedLists(whole_vectors(left["embedding"])), left["vec_id"].to_numpy()
            asking, names = whole_vectors(right["embedding"]), right["vec_id"].to_numpy()
            # A query's own rows are left out only now, so it looks for so many more.
            own = int(left["vec_id"].value_counts().max())
            for place, found in lists.candidates(asking, k + own):
                found = found[ids[found] != names[place]]
                scores = lists.scores(asking[place], found)
                first = np.lexsort([ids[found], -scores])[:k]
                out.append(pd.DataFrame({"query_id": names[place], "vec_id": ids[found[first]], "score": scores[first]}))
        return pd.concat(out[1:] or out)

    cell = ["size", "block", "part"]
    found = rows.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(matched, f"query_id {kind}, vec_id {kind}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return best_matches(vectors, vectors.where("vec_id % 50 = 0"))
