"""Benchmark passages in training texts, found by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions, so
a changed word does not hide a passage from all masks. Seeds of the benchmark
items are joined with the seeds of each text; around a shared seed the two are
laid side by side and their overlap is verified, changed words allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import paired, pieces, read_documents, texts

WORD = re.compile(r"\w+")
# Any 12 words in a row with at most two of them changed match one of these.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 6, 7), (0, 2, 3, 6, 7, 8))
# In an item of 6 to 11 words with at most a fifth of them changed, three in a row are equal.
SHORT_MASKS = ((0, 1, 2),)


def seeds(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Places where all words under the mask are known (id above 0), and their names."""
    n = len(ids) - mask[-1]
    if n <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    known = np.ones(n, dtype=bool)
    for k in mask:
        known &= ids[k : k + n] > 0
    at = np.nonzero(known)[0]
    name = np.full(len(at), mask[-1] * 64 + mask[1], dtype=np.uint64)
    for k in mask:
        name = paired(name, ids[at + k].astype(np.uint64))
    return at, name


def best_overlap(same: np.ndarray, min_share: float) -> tuple[int, int]:
    """The stretch with the highest sum when a match adds 1 - share and a change costs share.

    Its share of matches is at least ``min_share``.
    """
    total = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - min_share, -min_share) + 1e-9)])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    return int(np.argmin(total[: end + 1])), end


class Index:
    """Seeds of some benchmark items, sorted by name."""

    def __init__(self, items: list[tuple]):
        self.words: dict[str, int] = {}
        self.items = [(key, np.array([self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall(text.lower())])) for key, text in items]
        names, places = [np.empty(0, dtype=np.uint64)], [np.empty((0, 2), dtype=np.int64)]
        self.masks: set[tuple[int, ...]] = set()
        for number, (_, ids) in enumerate(self.items):
            masks = () if len(ids) < 6 else SHORT_MASKS if len(ids) < 12 else MASKS
            self.masks.update(masks)
            for mask in masks:
                at, name = seeds(ids, mask)
                names.append(name)
                places.append(np.stack([np.full(len(at), number), at], axis=1))
        names, places = np.concatenate(names), np.concatenate(places)
        order = np.argsort(names, kind="stable")
        self.names, self.places = names[order], places[order]

    def overlaps(self, ids: np.ndarray, min_words: int, min_share: float) -> Iterator[tuple]:
        """For each item that overlaps a text: (item id, start, words, equal words)."""
        if not len(self.names):
            return
        tried, best = set(), {}
        for mask in self.masks:
            at, name = seeds(ids, mask)
            first = np.searchsorted(self.names, name)
            hit = np.nonzero(self.names[np.minimum(first, len(self.names) - 1)] == name)[0]
            for i in hit:
                k = first[i]
                while k < len(self.names) and self.names[k] == name[i]:
                    number, place = self.places[k]
                    tried.add((int(number), int(at[i] - place)))
                    k += 1
        for number, shift in sorted(tried):
            key, item = self.items[number]
            low, high = max(0, -shift), min(len(item), len(ids) - shift)
            same = item[low:high] == ids[low + shift : high + shift]
            # A short item counts as a whole, also if its first or last word is changed.
            whole = len(same) == len(item) <= min_words and same.mean() >= min_share
            start, end = (0, len(item)) if whole else best_overlap(same, min_share)
            if end - start >= min(min_words, len(item)) and end - start > best.get(number, (0, 0, 0))[2]:
                best[number] = (key, low + shift + start, end - start, int(same[start:end].sum()))
        yield from best.values()


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 12, min_share: float = 0.8, block_chars: int = 20_000_000
) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Columns: doc_id, item_id, start_word, n_words and n_equal of the longest
    overlap. It spans ``min_words`` words, or the whole of a shorter item, with
    at least ``min_share`` of them equal in place; case and punctuation do not
    count. Items of fewer than six words are too short to tell, and null or
    empty texts overlap nothing.

    Documents are read once for each block of about ``block_chars`` characters
    of the benchmark, so the index sent to the executors has a fixed size.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // block_chars
    kinds = {**dict(docs.dtypes), **{"item_id": dict(benchmark.dtypes)["item_id"]}}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, start_word long, n_words long, n_equal long"
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Index(sorted(map(tuple, rows))))

        def overlaps(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                out = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = [np.array([index.words.get(w, 0) for w in WORD.findall(part.lower())], dtype=np.int64) for part in pieces(text or "")]
                    if ids:
                        out += [(doc_id, *x) for x in index.overlaps(np.concatenate(ids), min_words, min_share)]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "start_word", "n_words", "n_equal"])

        part = texts(docs).mapInPandas(overlaps, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept."""
    leaked = benchmark_overlaps(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents, to keep test questions out of training."""
    return benchmark_overlaps(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
