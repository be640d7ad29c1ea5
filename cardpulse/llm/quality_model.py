"""A quality classifier on random-indexing word vectors.

Every token has a fixed sparse random vector. Its word vector adds up the
random vectors of its neighbours, so words used alike lie close together
without a large co-occurrence table. A document is the mean of its tokens'
vectors; a two-layer network turns it into a score, and a temperature fitted
on rows kept apart makes the score a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import Memo, bounded_sample, fold, pieces, read_documents, saved, texts

TOKEN = r"\w+|[^\w\s]+"
SHAPES = ["<lower>", "<upper>", "<title>", "<mixed>", "<digits>", "<symbols>"]
SIZE, HIDDEN, NEIGHBOURS = 64, 32, 2


def shape(token: str) -> int:
    """The place in SHAPES of a token outside the vocabulary."""
    if token.isdigit():
        return 4
    if not any(map(str.isalnum, token)):
        return 5
    return 0 if token.islower() else 1 if token.isupper() else 2 if token.istitle() else 3


def token_ids(text: str | None, ids: dict[str, int]) -> Iterator[np.ndarray]:
    """Vocabulary places of a text's tokens, in bounded parts."""
    for part in pieces(text or ""):
        yield np.array([ids[t] for t in re.findall(TOKEN, part)], dtype=np.int64)


@dataclass
class QualityModel:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    layers: tuple | None
    temperature: float
    prior: float

    def lookup(self) -> dict[str, int]:
        """Places of known tokens; others get the place of their shape."""
        return Memo(lambda token: self.vocabulary.get(token) if token in self.vocabulary else shape(token))

    def features(self, text: str | None, ids: dict[str, int]) -> np.ndarray:
        total, n = np.zeros(SIZE), 0
        for part in token_ids(text, ids):
            if len(part):
                total += self.vectors[part].sum(axis=0, dtype=np.float64)
                n += len(part)
        return total / max(n, 1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        if self.layers is None:
            return np.full(len(features), self.prior)
        return 1 / (1 + np.exp(-np.clip(forward(self.layers, features)[1] / self.temperature, -30, 30)))


def forward(layers: tuple, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean, spread, w1, b1, w2, b2 = layers
    hidden = np.tanh((x - mean) / spread @ w1 + b1)
    return hidden, hidden @ w2 + b2


def train(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.005) -> tuple[tuple, float]:
    """Fit both layers with Adam on four fifths of the rows, the temperature on the rest."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(x))
    kept, apart = order[len(x) // 5 :], order[: len(x) // 5]
    mean, spread = x[kept].mean(axis=0), x[kept].std(axis=0) + 1e-6
    weights = [rng.normal(0, SIZE**-0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(kept), max(1, len(kept) // 128)):
            hidden, logits = forward((mean, spread, *weights), x[rows])
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [((x[rows] - mean) / spread).T @ back, back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    layers = (mean, spread, *weights)
    if not len(apart):
        return layers, 1.0
    logits, signs = forward(layers, x[apart])[1], 1 - 2 * y[apart]
    tried = np.geomspace(0.5, 8, 25)
    return layers, float(tried[np.argmin([np.logaddexp(0, signs * logits / t).mean() for t in tried])])


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 8_000, max_words: int = 20_000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    Rows without a label are skipped. The whole model is fitted on at most
    about ``max_documents`` labelled texts, half of each class where there are
    enough, and has vectors for the commonest ``max_words`` tokens. With labels
    of one class only, every score is that class; without labels it is 0.5.
    """
    spark = docs.sparkSession
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1) and doc_id is not null")
    shares = {row[0]: row[1] for row in usable.groupBy("quality").count().collect()}
    prior = shares.get(1, 0) / sum(shares.values()) if shares else 0.5
    chosen = F.broadcast(bounded_sample(usable, "quality", max_documents))
    sample = saved(texts(docs).join(chosen, "doc_id"), "quality-sample")
    tokens = sample.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?U)" + TOKEN), F.lit(0))).alias("token"))
    common = tokens.groupBy("token").count().where("count > 2").orderBy(F.desc("count"), "token").limit(max_words).collect()
    vocabulary = {name: i for i, name in enumerate([*SHAPES, *(row[0] for row in common)])}
    rng = np.random.default_rng(11)
    index = np.zeros((len(vocabulary), SIZE), dtype=np.float32)
    for row in index:
        row[rng.choice(SIZE, 6, replace=False)] = rng.choice([-1, 1], 6)
    model = QualityModel(vocabulary, index, None, 1.0, prior)
    if len(shares) < 2:
        return model
    shared = spark.sparkContext.broadcast(model)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        ids, total = model.lookup(), np.zeros_like(model.vectors)
        for batch in batches:
            for text in batch["text"]:
                for part in token_ids(text, ids):
                    order = np.argsort(part, kind="stable")
                    near = np.zeros((len(part), SIZE), dtype=np.float32)
                    for k in range(1, NEIGHBOURS + 1):
                        near[k:] += model.vectors[part[:-k]]
                        near[:-k] += model.vectors[part[k:]]
                    if len(part):
                        own, first = np.unique(part[order], return_index=True)
                        total[own] += np.add.reduceat(near[order], first)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    # A few tasks, so a few matrices of bounded size reach the driver.
    parts = sample.select("text").coalesce(8).mapInPandas(neighbours, "sums binary").collect()
    context = sum((np.frombuffer(row[0], dtype=np.float32).reshape(index.shape) for row in parts), np.zeros_like(index))
    scale = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)
    model.vectors = (scale(index) + scale(context)).astype(np.float32)
    rows = pooled(sample.select("doc_id", "text", "quality"), model, "quality").toPandas()
    x = np.array(rows["features"].tolist(), dtype=np.float64).reshape(-1, SIZE)
    known = rows["quality"].to_numpy()
    if len(set(known)) == 2:
        model.layers, model.temperature = train(x, known.astype(np.float64))
        # The sample has more of the rare class than the corpus has.
        odds = lambda share: np.log(share / (1 - share))
        model.layers = (*model.layers[:-1], model.layers[-1] + model.temperature * (odds(prior) - odds(known.mean())))
    return model


def pooled(docs: DataFrame, model: QualityModel, *keep: str) -> DataFrame:
    """The mean token vector of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        ids = model.lookup()
        for batch in batches:
            yield batch[list(keep)].assign(features=[model.features(text, ids).tolist() for text in batch["text"]])

    kinds = dict(docs.dtypes)
    return docs.mapInPandas(features, ", ".join([*(f"{c} {kinds[c]}" for c in keep), "features array<double>"]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: doc_id and score, the probability of label 1.

    A null, empty or blank text is scored as a text without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        ids = model.lookup()
        for batch in batches:
            features = np.array([model.features(text, ids) for text in batch["text"]]).reshape(-1, SIZE)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(features)})

    return texts(docs).mapInPandas(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    found = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
