"""From raw documents to training sequences.

Each stage takes the documents that the one before kept. ``run`` writes the
result of each as Parquet and reads it again, so a later failure never costs
an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.llm.common import read_documents, saved
from cardpulse.llm.decontaminate import read_benchmark, without_benchmark
from cardpulse.llm.language import with_known_language
from cardpulse.llm.near_duplicates import without_near_duplicates
from cardpulse.llm.packing import default_tokenizer, pack
from cardpulse.llm.repeated_passages import without_repeats


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in no language the corpus names."""
    return with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in more than one place."""
    return without_repeats(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, read_benchmark(spark, data_dir))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack what is left into sequences."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("known_language", known_language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder: one row per packed piece."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
