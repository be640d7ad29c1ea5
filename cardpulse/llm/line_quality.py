"""Line-first cleaning: judge each line, drop the bad ones, then judge what is left.

Everything is built from Spark SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import read_documents, texts

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
# Phrases of short lines that come from a site's frame, not from its text.
BOILERPLATE = (
    "accept cookies|all rights reserved|click here|cookie policy|enable javascript|"
    "lorem ipsum|privacy policy|read more|share this|sign up|subscribe|terms of (?:use|service)"
)


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    length = F.length(line)
    symbols = F.length(F.regexp_replace(line, SYMBOLS, ""))
    separators = F.length(F.regexp_replace(line, r"[^|»›>•·]+", ""))
    stops = F.length(F.regexp_replace(line, r"[^!?]+", ""))
    return (
        (symbols * 25 < length)
        & (separators < 3)
        & (stops * 20 < length + 40)
        & ~((length < 120) & line.rlike(f"(?i){BOILERPLATE}"))
        & ~line.rlike(r"^\P{L}*$")
    )


def clean_lines(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """Per document: its counts, the cleaned text, and whether it is kept.

    Counts are n_words, word_chars, n_symbols, n_dup_lines (lines equal to an
    earlier one) and n_repeat_words (words inside 8-word windows that occur
    more than once in the text; windows are compared by a 64-bit hash).
    base_failed marks texts of under 20 words or with over 30 % repeated words.
    cleaned_text has the good lines, repeated ones once; lost_share is the
    share of the lines' characters that went. A document is kept unless it
    base_failed or lost more than ``max_lost``. A null, empty or blank text has
    zero counts and is not kept.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE, -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE))
    step = texts(docs).select(
        "doc_id",
        words.alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
    )
    step = step.select(
        "doc_id",
        "n_symbols",
        "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.array_distinct(F.filter("lines", good_line)).alias("good"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    # Names of 2, 4 and 8 words, each from two names of half the length.
    span = 1
    while span < WINDOW:
        left = F.size("hashes") - span
        joined = F.zip_with(
            F.slice("hashes", F.lit(1), F.greatest(left, F.lit(0))),
            F.slice("hashes", F.lit(1 + span), F.greatest(left, F.lit(0))),
            lambda a, b: F.xxhash64(a, b),
        )
        step = step.withColumn("hashes", joined)
        span *= 2
    repeated = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ranked = F.array_sort(F.transform("hashes", lambda name, i: F.struct(name.alias("name"), i.alias("at"))))
    step = step.withColumn("ranked", F.when(repeated, ranked)).drop("hashes")
    same = lambda x, i: F.coalesce(x["name"] == F.get("ranked", i)["name"], F.lit(False))
    twice = F.filter("ranked", lambda x, i: same(x, i - 1) | same(x, i + 1))
    step = step.withColumn("starts", F.array_sort(F.transform(twice, lambda x: x["at"]))).drop("ranked")
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct((done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n"), at.alias("last")),
        lambda done: done["n"],
    )
    size = lambda lines: F.length(F.array_join(lines, ""))
    step = step.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join("good", "\n").alias("cleaned_text"),
        F.coalesce(1 - size("good") / F.nullif(size("lines"), F.lit(0)), F.lit(0.0)).alias("lost_share"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return step.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return clean_lines(read_documents(spark, data_dir)).drop("cleaned_text", "lost_share")
