"""Token counts under a unigram segmentation of a piece vocabulary.

A pre-token (a word with its leading space mark) is cut into the vocabulary
pieces of the highest total score. The best score of a prefix does not depend
on what follows, so pre-tokens live in a trie: the forward step runs once for
each distinct prefix, and the node that ends a pre-token stores its count.
"""

from __future__ import annotations

import gc
import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import pieces, read_documents, texts

MARK = "▁"
# A character outside the vocabulary is written as its UTF-8 bytes, one token
# each, at this score a byte; it is below every piece's.
BYTE_SCORE = -25.0


def piece_scores(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with scores by Zipf's law.

    The file orders pieces by how early they were merged, commonest first; a
    piece of rank r gets log(1 / (r + 1)), less the log of the sum of all.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
    names = [model.id_to_piece(i) for i in range(model.vocab_size()) if not special(i)]
    total = math.log(sum(1 / (r + 1) for r in range(len(names))))
    return {name: -math.log(r + 1) - total for r, name in enumerate(names)}


class PrefixTrie:
    """Pre-tokens by prefix, with the best segmentation of each prefix.

    A node holds its children, the best score and token count of its prefix,
    and the vocabulary pieces that may still go on from here, each with the
    score and count where it began. Ties go to fewer tokens. ``counts`` has
    the pre-tokens seen. Nodes start afresh beyond ``limit`` of them, counts
    beyond four times as many.
    """

    def __init__(self, scores: dict[str, float], limit: int = 250_000):
        self.limit, self.counts = limit, {}
        self.vocabulary: dict = {}
        for piece, score in scores.items():
            node = self.vocabulary
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = score
        self.clear()

    def clear(self) -> None:
        self.root, self.size = ({}, 0.0, 0, ()), 1

    def step(self, node: tuple, char: str) -> tuple:
        """The node of one more character."""
        _, score, tokens, started = node
        best, fewest, going = None, 0, []
        for piece, before, n in (*started, (self.vocabulary, score, tokens)):
            longer = piece.get(char)
            if longer is None:
                continue
            going.append((longer, before, n))
            own = longer.get("")
            if own is not None and (best is None or before + own > best or before + own == best and n + 1 < fewest):
                best, fewest = before + own, n + 1
        size = len(char.encode("utf-8", "surrogatepass"))
        if best is None or score + BYTE_SCORE * size > best:
            best, fewest = score + BYTE_SCORE * size, tokens + size
        return {}, best, fewest, tuple(going)

    def count(self, word: str) -> int:
        """Tokens of a pre-token."""
        if self.size > self.limit:
            self.clear()
        if len(self.counts) > 4 * self.limit:
            self.counts.clear()
        node = self.root
        for char in word:
            child = node[0].get(char)
            if child is None:
                child = node[0][char] = self.step(node, char)
                self.size += 1
            node = child
        self.counts[word] = node[2]
        return node[2]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: doc_id, n_words and n_tokens.

    ``vocabulary`` is the path of a SentencePiece model file on every machine.
    Words are runs without white space. A null, empty or blank text has 0 of
    both. Each task keeps one trie of bounded size; nothing is shuffled.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A trie is many small objects without cycles; looking for cycles among
        # them would take more time than the counting.
        gc.disable()
        try:
            trie = PrefixTrie(piece_scores(vocabulary))
            for batch in batches:
                words, tokens = [], []
                for text in batch["text"]:
                    n = total = 0
                    for part in pieces(text or ""):
                        found = [MARK + word for word in part.split()]
                        n += len(found)
                        for word in found:
                            count = trie.counts.get(word)
                            total += trie.count(word) if count is None else count
                    words.append(n)
                    tokens.append(total)
                yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_tokens": tokens})
        finally:
            # The worker goes on to other tasks.
            gc.enable()

    kind = dict(docs.dtypes)["doc_id"]
    return texts(docs).mapInPandas(counted, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, to size a training run."""
    return count_tokens(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
