"""Language identification by words, with character n-grams for unseen words.

A word of the learned vocabulary adds its log frequency in each language. An
unseen word backs off: its longest character n-grams that the model knows are
averaged, and shorter ones are tried only when none of the longer is known.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardpulse.llm.common import Memo, bounded_sample, fold, pieces, read_documents, texts

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNKNOWN = "und"


@dataclass
class Shares:
    """Log frequency per language of many keys, as rows of one table: far smaller than an array for each."""

    rows: dict[str, int]
    table: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    words: Shares
    grams: Shares

    def word_scores(self, word: str) -> np.ndarray | None:
        """Log frequency per language; None where the model has no evidence."""
        known = self.words.rows.get(word)
        if known is not None:
            return self.words.table[known]
        marked, rows = f"<{word}>", self.grams.rows
        for size in range(LONGEST, 0, -1):
            found = [rows[g] for i in range(len(marked) - size + 1) if (g := marked[i : i + size]) in rows]
            if found:
                return self.grams.table[found].mean(axis=0)
        return None


def log_shares(*kinds: dict[str, np.ndarray]) -> Shares:
    """Smoothed log frequency per language of each key, among the keys of its kind."""
    keys, tables = [], []
    for counts in filter(None, kinds):
        table = np.array(list(counts.values()), dtype=np.float64) + 0.5
        keys += counts
        tables.append(np.log(table / table.sum(axis=0)).astype(np.float32))
    return Shares({key: i for i, key in enumerate(keys)}, np.concatenate(tables) if tables else np.empty((0, 0), dtype=np.float32))


def fit_languages(labelled: DataFrame, max_documents: int = 20_000, words_per_language: int = 50_000) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang); rows without a language are skipped.

    The model is fitted on at most about ``max_documents`` whole texts, spread
    evenly over the languages, and keeps the commonest ``words_per_language``
    words of each. These two limits bound what reaches the driver.
    """
    rows = bounded_sample(texts(labelled, "lang").where("lang is not null and text is not null"), "lang", max_documents)
    words = rows.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= words_per_language).drop("rank").toPandas()
    languages = sorted(top["lang"].unique())
    place = {x: i for i, x in enumerate(languages)}
    by_word, by_gram = {}, {}
    for lang, word, n in zip(top["lang"], top["word"], top["n"]):
        i = place[lang]
        # A word seen once says less than its n-grams do.
        if n > 1:
            by_word.setdefault(word, np.zeros(len(languages)))[i] += n
        marked = f"<{word}>"
        for size in range(1, LONGEST + 1):
            for k in range(len(marked) - size + 1):
                by_gram.setdefault(marked[k : k + size], np.zeros(len(languages)))[i] += n
    common = {g: c for g, c in by_gram.items() if c.sum() > 4}
    grams = log_shares(*[{g: c for g, c in common.items() if len(g) == size} for size in range(1, LONGEST + 1)])
    return LanguageModel(languages, log_shares(by_word), grams)


def language_of(spark: SparkSession, model: LanguageModel):
    """A column function: text to a struct of lang_pred and score.

    ``score`` is the language's posterior share with equal priors. A text that
    is null or has no letter gets ``und`` and 0. A text with letters always gets
    a learned language (without evidence the first one, at an equal share),
    unless the model has learned none.
    """
    shared = spark.sparkContext.broadcast(model)

    def predicted(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        none = np.zeros(len(model.languages), dtype=np.float32)

        def scores(word: str) -> np.ndarray | None:
            if not any(map(str.isalpha, word)):
                return None
            found = model.word_scores(word)
            return none if found is None else found

        # Each score is an array, and every task has a memo of its own.
        memo = Memo(scores, limit=100_000)
        for column in columns:
            names, shares = [], []
            for text in column:
                total, letters = none.astype(np.float64), False
                for part in pieces(text or ""):
                    rows = [x for x in map(memo.__getitem__, LETTERS.findall(part.lower())) if x is not None]
                    if rows:
                        letters = True
                        total += np.array(rows).sum(axis=0, dtype=np.float64)
                if letters and len(total):
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    shares.append(float(1 / np.exp(total - total[best]).sum()))
                else:
                    names.append(UNKNOWN)
                    shares.append(0.0)
            yield pd.DataFrame({"lang_pred": names, "score": shares})

    return F.pandas_udf(predicted, "lang_pred string, score double")


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score, from its text alone."""
    found = language_of(docs.sparkSession, model)("text").alias("found")
    return texts(docs).select("doc_id", found).select("doc_id", "found.*")


def with_known_language(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is clear, all columns kept.

    Learns from the ``lang`` of the documents themselves. Texts without a letter
    and texts whose best language has a share under ``min_score`` go. Where no
    document names its language, none can be ruled out, and all texts with a
    letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(docs.sparkSession, model)("text")
    return docs.where(found["score"] >= min_score)


def held_out_fold(folds: int = 4, held: int = 2):
    return fold("doc_id", folds) == held


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = read_documents(spark, data_dir)
    model = fit_languages(docs.where(~held_out_fold()))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out_fold().alias("held_out"), "lang_pred", "score")
