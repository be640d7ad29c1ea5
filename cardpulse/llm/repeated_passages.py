"""Removal of byte strings that occur more than once in a corpus.

As in suffix sorting by bucket-pointer refinement, positions first fall into
buckets by the few bytes that start there, and the bucket of a longer string is
named by the buckets of its parts at later offsets, so each refinement reuses
the last one. A position is compared only with its own bucket.

To keep the buckets small on a cluster, not every position is listed. A window
of 200 bytes is filed under the lowest-named short string inside it. Windows
that overlap mostly share that string and form a run; equal windows are always
filed under equal strings. So:

1. List the runs with the name of their string and of all bytes they cover.
2. Runs whose string occurs once hold nothing repeated. Runs covered by the
   same bytes as another are repeated as a whole.
3. Only the few others, at the edges of repeated passages, are compared window
   by window within their bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import paired, read_documents, saved, texts

WINDOW = 200
SHORT = 32
# Short strings inside a window.
INSIDE = WINDOW - SHORT + 1
BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
# Bytes worked on at a time; positions within them fit the low bits of a name.
SLICE = 1 << 18
PLACE = np.uint64((1 << 20) - 1)
# Runs of one bucket that a single task compares.
LARGE_BUCKET = 20_000


def buckets(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the short strings and of the windows that start at each byte."""
    named, size = {1: BYTES[text]}, 1
    while 2 * size <= WINDOW:
        half = named[size]
        named[2 * size] = paired(half[: max(0, len(half) - size)], half[size:])
        size *= 2
    n = max(0, len(text) - WINDOW + 1)
    windows, at = named[size][:n], size
    while at < WINDOW:
        size = 1 << ((WINDOW - at).bit_length() - 1)
        windows = paired(windows, named[size][at : at + n])
        at += size
    return named[SHORT], windows


def lowest(names: np.ndarray, n: int) -> np.ndarray:
    """Where the lowest-named short string of each of the first n windows starts."""
    packed = (names & ~PLACE) | np.arange(len(names), dtype=np.uint64)
    size = 1
    while 2 * size <= INSIDE:
        packed = np.minimum(packed[:-size], packed[size:])
        size *= 2
    rest = INSIDE - size
    return (np.minimum(packed[:n], packed[rest : rest + n]) & PLACE).astype(np.int64)


def slices(found: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts put together to slices: bytes, and the text and place there of each byte.

    A long text goes on in the next slice, overlapping by one byte less than a
    window, so each window is whole in exactly one slice.
    """
    parts, size = [], 0
    for number, text in enumerate(found):
        for at in range(0, max(1, len(text) - WINDOW + 1), SLICE):
            part = text[at : at + SLICE + WINDOW - 1]
            if len(part) < WINDOW:
                continue
            if size + len(part) > 2 * SLICE and parts:
                yield joined(parts)
                parts, size = [], 0
            parts.append((number, at, part))
            size += len(part)
    if parts:
        yield joined(parts)


def joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    length = [len(p[2]) for p in parts]
    first = np.cumsum(length) - length
    shift = np.repeat(np.array([p[1] for p in parts]) - first, length)
    return np.frombuffer(b"".join(p[2] for p in parts), dtype=np.uint8), np.repeat([p[0] for p in parts], length), np.arange(sum(length)) + shift


def whole(owner: np.ndarray) -> np.ndarray:
    """Starts of the windows that lie within one text of a slice."""
    return np.nonzero(owner[: len(owner) - WINDOW + 1] == owner[WINDOW - 1 :])[0]


def encoded(found: pd.Series) -> list[bytes]:
    return [(text or "").encode("utf-8", "surrogatepass") for text in found]


def window_runs(docs: DataFrame) -> DataFrame:
    """Runs of windows filed under the same short string.

    Columns: doc_id, start, length (windows), bucket (name of the string) and
    content (name of all bytes that the windows cover).
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for text, owner, place in slices(encoded(batch["text"])):
                short, windows = buckets(text)
                at = whole(owner)
                filed = lowest(short, len(windows))[at]
                first = np.concatenate([[0], np.nonzero((np.diff(filed) != 0) | (np.diff(at) != 1))[0] + 1])
                length = np.diff(np.append(first, len(at)))
                # Fewer windows than bytes in one: the outer two cover everything.
                ends = paired(windows[at[first]], windows[at[first + length - 1]])
                yield pd.DataFrame(
                    {
                        "doc_id": ids[owner[at[first]]],
                        "start": place[at[first]],
                        "length": length,
                        "bucket": short[filed[first]].view(np.int64),
                        "content": paired(ends, length.astype(np.uint64)).view(np.int64),
                    }
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInPandas(runs, f"doc_id {kind}, start long, length int, bucket long, content long")


def covered_bytes(docs: DataFrame) -> DataFrame:
    """The bytes of the marked runs, with their bucket."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, own in zip(batch["doc_id"], encoded(batch["text"]), batch["marks"]):
                rows = [(m["bucket"], doc_id, m["start"], text[m["start"] : m["start"] + m["length"] + WINDOW - 1]) for m in own if m["bucket"] is not None]
                if rows:
                    yield pd.DataFrame(rows, columns=["bucket", "doc_id", "start", "covered"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInPandas(cut, f"bucket long, doc_id {kind}, start long, covered binary")


def named_windows(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Each window of the rows' bytes, named together with its bucket."""
    ids, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    bucket = rows["bucket"].to_numpy().view(np.uint64)
    for text, owner, place in slices(list(rows["covered"])):
        at = whole(owner)
        own = owner[at]
        name = paired(bucket[own], buckets(text)[1][at]).view(np.int64)
        yield pd.DataFrame({"name": name, "doc_id": ids[own], "start": start[own] + place[at]})


def repeated_windows(runs: DataFrame) -> DataFrame:
    """Windows (doc_id, start, length 1) that occur twice or more in their bucket.

    Small buckets are compared within a task. The windows of large ones are
    counted by name over all tasks, so no task holds a whole bucket.
    """
    kind = dict(runs.dtypes)["doc_id"]
    large = runs.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET).select("bucket")
    large = saved(large, "large-buckets")

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            if not len(batch):
                continue
            # The last bucket may go on in the next batch.
            last = batch["bucket"].to_numpy() == batch["bucket"].iloc[-1]
            rest = batch[last]
            yield from twice(batch[~last])
        if rest is not None:
            yield from twice(rest)

    def twice(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        found = list(named_windows(rows.reset_index(drop=True)))
        if found:
            found = pd.concat(found, ignore_index=True)
            yield found.loc[found["name"].duplicated(keep=False), ["doc_id", "start"]]

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from named_windows(batch)

    small = runs.join(large, "bucket", "left_anti").select("bucket", "doc_id", "start", "covered")
    found = small.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(within, f"doc_id {kind}, start long")
    if not large.isEmpty():
        rows = runs.join(large, "bucket", "left_semi").select("bucket", "doc_id", "start", "covered")
        rows = saved(rows.mapInPandas(named, f"name long, doc_id {kind}, start long"), "large-bucket-windows")
        again = rows.groupBy("name").count().where("count > 1").select("name")
        found = found.unionByName(rows.join(again, "name").select("doc_id", "start"))
    return found


def kept_bytes(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and the runs they form."""
    change = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(change, np.minimum(starts, len(text)), 1)
    np.add.at(change, np.minimum(starts + lengths + WINDOW - 1, len(text)), -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte inside a 200-byte string that also starts elsewhere.

    Texts are UTF-8 bytes and strings never cross documents; all copies go, the
    first one too, and strings are judged on the input. One row per document:
    doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256, and
    kept_text, which is null where nothing was removed. Half a character at a
    cut is left out of kept_text. A null text is empty; texts under 200 bytes
    stay whole. Rows that repeat a doc_id count as documents of their own; if
    their texts differ, each loses the places of both.
    """
    rows = texts(docs)
    kind = dict(docs.dtypes)["doc_id"]
    runs = window_runs(rows)
    again = runs.groupBy("bucket").count().where("count > 1").select("bucket")
    shared = saved(runs.join(again, "bucket", "left_semi"), "shared-runs")
    contents = shared.groupBy("bucket", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "length")).alias("run")
    )
    contents = saved(contents, "run-contents")
    # A bucket with a run of its own kind needs a look, at one run of each content.
    open_buckets = contents.where("n = 1").select("bucket").distinct()
    closer = contents.join(open_buckets, "bucket", "left_semi").select("run.*", "bucket")
    copies = shared.join(contents.where("n > 1").select("bucket", "content"), ["bucket", "content"])
    marks = copies.select("doc_id", "start", "length", F.lit(None).cast("long").alias("bucket")).unionByName(closer)
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "bucket")).alias("marks"))
    marked = saved(rows.join(marks, "doc_id"), "marked-texts")
    edges = repeated_windows(saved(covered_bytes(marked), "edge-runs"))
    edges = edges.groupBy("doc_id").agg(F.collect_set("start").alias("edges"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, own, edge in zip(batch["doc_id"], encoded(batch["text"]), batch["marks"], batch["edges"]):
                known = [(m["start"], m["length"]) for m in own if m["bucket"] is None]
                known += [(start, 1) for start in (edge if edge is not None else ())]
                spans = np.array(known, dtype=np.int64).reshape(-1, 2)
                kept, gone, n = kept_bytes(text, spans[:, 0], spans[:, 1])
                out.append((doc_id, len(text), gone, n, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if gone else None))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    changed = marked.join(edges, "doc_id", "left").mapInPandas(removed, schema)
    text = F.coalesce("text", F.lit(""))
    others = rows.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
    others = others.join(marked.select("doc_id").distinct(), "doc_id", "left_anti")
    zero = F.lit(0).cast("long")
    return changed.unionByName(
        others.withColumns({"n_removed": zero, "n_spans": zero, "kept_text": F.lit(None).cast("string")})
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, all columns kept.

    ``n_chars``, where it is a column, follows the text. Documents of which
    only white space is left are dropped; those that lost nothing stay.
    """
    changed = remove_repeats(docs).where("n_removed > 0").select("doc_id", F.col("kept_text").alias("_kept_text")).dropDuplicates(["doc_id"])
    found = docs.join(changed, "doc_id", "left").where(r"_kept_text is null or _kept_text rlike '\\S'")
    found = found.withColumn("text", F.coalesce("_kept_text", "text"))
    if "n_chars" in docs.columns:
        kind = dict(docs.dtypes)["n_chars"]
        found = found.withColumn("n_chars", F.when(F.col("_kept_text").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that also occur elsewhere, and what is left."""
    return remove_repeats(read_documents(spark, data_dir)).drop("kept_text")
