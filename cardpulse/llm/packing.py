"""Packing of documents into training sequences, related texts together.

Documents are dealt over shards by rare tokens that they share, so related ones
meet; each shard has its own BM25 index over token ids. The first document of a
sequence is the seed: the unused documents of its shard that BM25 ranks nearest
fill the window. One that does not fit is cut, and its rest seeds the next
sequence, so sequences are full.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import read_documents, saved, texts

END = 1
PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


# How byte-level tokenizers split a text before merging bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def piece_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary with their ids.

    The file writes printable Latin-1 characters for their own bytes and the
    characters from 256 on for the other bytes, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, piece)): i for piece, i in vocabulary.items() if byte.keys() >= set(piece)}


class Encoder:
    """Token ids of texts as packed bytes, under a byte-level BPE tokenizer file.

    The ids of such a file follow the order of its merges, so they serve as the
    ranks of an encoder that is several times as fast as the file's own library.
    Special tokens are ordinary text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {x["content"] for x in content["added_tokens"]}
        ranks = piece_bytes({piece: i for piece, i in content["model"]["vocab"].items() if piece not in special})
        self.width = np.dtype("<u2" if max(ranks.values()) < 1 << 16 else "<u4")
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        ids.append(END)
        return array("H" if self.width.itemsize == 2 else "I", ids).tobytes()


class Neighbours:
    """An inverted BM25 index over the token ids of one shard.

    The entries of a token stand together, so a seed reads those of its own
    tokens only. A token of many documents has a row with a weight for each
    document instead, which is faster to add up.
    """

    def __init__(self, ids: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        found = [np.unique(x, return_counts=True) for x in ids]
        self.terms = [x[0] for x in found]
        terms, times = np.concatenate(self.terms), np.concatenate([x[1] for x in found]).astype(np.float32)
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), list(map(len, self.terms)))
        length = np.array([len(x) for x in ids], dtype=np.float32)
        spread = np.bincount(terms)
        rarity = np.log(1 + (len(ids) - spread + 0.5) / (spread + 0.5)).astype(np.float32)
        weight = rarity[terms] * times * (k1 + 1) / (times + k1 * (1 - b + b * length[docs] / length.mean()))
        wide = spread > len(ids) / 8
        self.row = np.where(wide, np.cumsum(wide) - 1, -1)
        self.rows = np.zeros((int(wide.sum()), len(ids)), dtype=np.float32)
        inside = wide[terms]
        self.rows[self.row[terms[inside]], docs[inside]] = weight[inside]
        terms, docs, weight = terms[~inside], docs[~inside], weight[~inside]
        order = np.argsort(terms, kind="stable")
        self.docs, self.weight = docs[order], weight[order]
        self.bounds = np.concatenate([[0], np.cumsum(np.where(wide, 0, spread))])

    def nearest(self, doc: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with the seed, best first."""
        terms = self.terms[doc]
        row = self.row[terms]
        scores = self.rows[row[row >= 0]].sum(axis=0)
        terms = terms[row < 0].astype(np.int64)
        entries = [slice(*x) for x in zip(self.bounds[terms].tolist(), self.bounds[terms + 1].tolist())]
        if entries:
            docs, weight = (np.concatenate([x[e] for e in entries]) for x in (self.docs, self.weight))
            scores = scores + np.bincount(docs, weight, minlength=len(used))
        found = np.nonzero((scores > 0) & ~used)[0]
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(ids: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset).

    All sequences have ``window`` ids, but for the shard's last ones: what is
    left is cut into sequences whose lengths are powers of two, which need no
    padding.
    """
    index, used, order = Neighbours(ids), np.zeros(len(ids), dtype=bool), iter(range(len(ids)))
    left = sum(map(len, ids))
    room = lambda: window if left >= window else 1 << (left.bit_length() - 1)
    sequence, size, offset, near = 0, room(), 0, iter(())
    while left:
        doc = next((int(d) for d in near if not used[d]), None)
        if doc is None:
            doc = next(d for d in order if not used[d])
        used[doc] = True
        if not offset:
            near = iter(index.nearest(doc, used))
        start = 0
        while start < len(ids[doc]):
            length = min(size - offset, len(ids[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset, left = start + length, offset + length, left - length
            if offset == size and left:
                sequence, size, offset = sequence + 1, room(), 0
                # The rest of a cut document seeds the next sequence.
                near = iter(index.nearest(doc, used) if 0 < len(ids[doc]) - start < size else ())


def token_order(tokens: DataFrame, width: np.dtype) -> np.ndarray:
    """Two random orders of all token ids in which rare ones tend to come first.

    The first token of a document in such an order is the same for two documents
    with a chance that grows with the rare tokens they share. Tokens of a single
    document come last.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.unique(np.frombuffer(ids, dtype=width))
                if found[-1] >= len(total):
                    total = np.pad(total, (0, int(found[-1]) + 1 - len(total)))
                total[found] += 1
        yield pd.DataFrame({"token": np.nonzero(total)[0], "n": total[total > 0]})

    spread = tokens.select("ids").mapInPandas(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(int(spread["token"].max()) + 1 if len(spread) else 1)
    n[spread["token"]] = spread["n"]
    weight = np.where(n > 1, np.log((n.max() + 1) / np.maximum(n, 1)), 1e-9)
    return np.random.default_rng(5).exponential(size=(2, len(n))) / weight


def deal(sizes: pd.DataFrame, shard_bytes: int) -> dict[tuple[int, int], tuple[int, int]]:
    """The first shard and the number of shards of each key: large keys are split, small ones merged."""
    shards, shard, filled = {}, 0, 0
    for key, part, size in sorted(zip(sizes["key"], sizes["part"], sizes["size"])):
        if filled and filled + size > shard_bytes:
            shard, filled = shard + 1, 0
        count = max(1, -(-int(size) // shard_bytes))
        shards[key, part] = shard, count
        shard, filled = (shard + count, 0) if count > 1 else (shard, filled + size)
    return shards


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, shard_bytes: int = 8_000_000) -> DataFrame:
    """Cut and pack all documents into sequences of ``window`` token ids.

    A document is its ids and an end id; a null or empty text is the end id
    alone. One row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens
    (all ids of the document), sequence_id, and offset in the sequence. Each id
    is in one piece. ``tokenizer`` is the path of a byte-level BPE tokenizer file
    on every machine. A shard is at most about ``shard_bytes`` of text, or one longer
    document, and holds documents whose first token in a random order is the same.
    """
    kind, width = dict(docs.dtypes)["doc_id"], Encoder(tokenizer).width

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            yield batch[["doc_id", "at", "size"]].assign(ids=[encoder.encode(x or "") for x in batch["text"]])

    size, at = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.xxhash64("doc_id", F.lit(5))
    rows = texts(docs).select("doc_id", at.alias("at"), size.alias("size"), "text")
    tokens = saved(rows.mapInPandas(encoded, f"doc_id {kind}, at long, size long, ids binary"), "tokens")
    order = token_order(tokens, width)

    def keys(batch: pd.DataFrame) -> np.ndarray:
        found = [np.frombuffer(x, dtype=width) for x in batch["ids"]]
        return np.array([[x[order[0][x].argmin()], x[order[1][x].argmin()]] for x in found], dtype=np.int64).reshape(-1, 2)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = keys(batch)
            yield pd.DataFrame({"key": found[:, 0], "second": found[:, 1], "size": batch["size"]})

    sizes = saved(tokens.select("size", "ids").mapInPandas(keyed, "key long, second long, size long"), "keys")
    # A key too large for one shard is told apart by its documents' second tokens.
    large = sizes.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") > shard_bytes)
    large = saved(large.select("key", F.ceil(F.col("size") * 4 / shard_bytes).alias("parts")), "large-keys")
    parts = {r.key: r.parts for r in large.collect()}
    part = F.coalesce(F.col("second") % F.col("parts"), F.lit(0)).alias("part")
    sizes = sizes.join(F.broadcast(large), "key", "left").groupBy("key", part).agg(F.sum("size").alias("size"))
    shards = deal(sizes.toPandas(), shard_bytes)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shards[key, second % parts.get(key, 1)] for key, second in keys(batch).tolist()]
            yield batch[["doc_id", "ids"]].assign(shard=[first + at % count for (first, count), at in zip(found, batch["at"])])

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", kind="stable")
        ids, names = [np.frombuffer(x, dtype=width) for x in group["ids"]], group["doc_id"].to_list()
        out = [
            (names[d], start, length, zlib.crc32(ids[d][start : start + length].astype("<u4").tobytes()), len(ids[d]), sequence, offset)
            for d, start, length, sequence, offset in pack_shard(ids, window)
        ]
        found = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        found["sequence_id"] += int(group["shard"].iloc[0]) << 32
        return found

    tokens = tokens.select("doc_id", "at", "ids").mapInPandas(dealt, f"doc_id {kind}, ids binary, shard long")
    return tokens.groupBy("shard").applyInPandas(packed, f"doc_id {kind}, {PIECE_SCHEMA}")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 2048 token ids."""
    return pack(read_documents(spark, data_dir), default_tokenizer())
