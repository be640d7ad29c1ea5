"""How the wording of each source differs from that of others in its language.

Equal texts of a language are one text with a number of copies in each source, so
each is cut into terms once. Shares of terms are compared between all sources of
a language. Most terms are missing in most sources, and a missing term has the
same share throughout a source. So a pair of sources starts from the value for
terms that both lack, and only terms that one or both have correct it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.common import pieces, read_documents, saved, texts

# Letters and everything outside ASCII form terms; the rest separates them.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
LEAST_DOCUMENTS = 3
BEST_TERMS = 200
# So many distinct terms a task holds before it passes their counts on.
HELD_TERMS = 500_000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text of a language once: (lang, text, sources), with its copies in each source."""
    rows = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    # Equal texts meet in each task before the shuffle, so many copies are no burden.
    once = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return once.join(copies, ["lang", "digest"]).select("lang", "text", "sources")


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: documents that have it, and its occurrences."""

    def rows(held: dict) -> Iterator[pd.DataFrame]:
        for (lang, source), (within, times) in held.items():
            terms = [term.decode("utf-8", "surrogatepass") for term in times]
            columns = {"term": terms, "docs": [within[t] for t in times], "n": list(times.values())}
            if terms:
                yield pd.DataFrame({"lang": lang, "source": source, **columns})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, text, sources in zip(batch["lang"], batch["text"], batch["sources"]):
                times = Counter()
                for piece in pieces(text):
                    times.update(piece.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split())
                for place in sources:
                    copies = place["copies"]
                    within, total = held.setdefault((lang, place["source"]), (Counter(), Counter()))
                    if copies == 1:
                        within.update(times.keys())
                        total.update(times)
                    else:
                        within.update(dict.fromkeys(times, copies))
                        total.update({term: n * copies for term, n in times.items()})
                if sum(len(total) for _, total in held.values()) > HELD_TERMS:
                    yield from rows(held)
                    held = {}
        yield from rows(held)

    found = distinct_texts(docs).mapInPandas(counted, "lang string, source string, term string, docs long, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term in units of 1e-9, plus one. Decimals keep large counts exact."""
    n, total, terms = [(F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)") for c in (n, total, terms)]
    grown = (n + F.lit(1)) * F.lit(1_000_000_000)
    return F.lit(1) + F.call_function("div", grown, F.greatest(total + terms, F.lit(1)))


def gap(p: str, q: str) -> Column:
    """The squared difference of two shares over the second, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def best(rows: DataFrame, limit: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= limit) if limit else ranked


def source_divergence(docs: DataFrame) -> DataFrame:
    """Sources compared with each other and with their whole language.

    Part ``pair``: how far a source is from each other one of its language. Part
    ``term``: its 200 terms that stand out most against the language. Null texts,
    languages and sources count as empty. Terms of fewer than three documents of a
    language are left out; a language without others gives pairs of value 0, and
    no documents give no rows. Repeated rows count as documents of their own.
    """
    docs = texts(docs, "lang", "source").select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    everywhere = Window.partitionBy("lang", "term")
    cells = term_counts(docs).withColumns({"known": F.sum("docs").over(everywhere), "all": F.sum("n").over(everywhere)})
    cells = saved(cells.where(F.col("known") >= LEAST_DOCUMENTS).drop("docs", "known"), "terms")

    languages = cells.select("lang", "term", "all").distinct().groupBy("lang")
    languages = languages.agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("language_n"))
    groups = docs.select("lang", "source").distinct().join(languages, "lang", "left")
    groups = groups.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left").fillna(0)
    groups = saved(groups.withColumn("none", share(F.lit(0), "source_n", "terms")), "groups")
    cells = cells.join(groups, ["lang", "source"]).withColumn("p", share("n", "source_n", "terms"))

    terms = cells.withColumn("q", share("all", "language_n", "terms")).where("p > q")
    terms = best(terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value")), BEST_TERMS)

    # The other source of a pair, under names of its own.
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    apart = F.col("source") != F.col("item")
    lacking = groups.join(others, "lang").where(apart).withColumn("value", F.col("terms") * gap("none", "other_none"))
    # Of the terms that a source has, only the different shares matter.
    shares = cells.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("times"))
    one = shares.join(others, "lang").where(apart)
    one = one.withColumn("value", F.col("times") * (gap("p", "other_none") - gap("none", "other_none")))
    swapped = shares.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"), F.col("p").alias("q"), "times")
    other = groups.join(swapped, "lang").where(apart)
    other = other.withColumn("value", F.col("times") * (gap("none", "q") - gap("none", "other_none")))
    second = cells.select("lang", "term", F.col("source").alias("item"), F.col("none").alias("other_none"), F.col("p").alias("q"))
    both = cells.join(second, ["lang", "term"]).where(apart)
    both = both.withColumn("value", gap("p", "q") - gap("p", "other_none") - gap("none", "q") + gap("none", "other_none"))
    pairs = [rows.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for rows in (lacking, one, other, both)]
    pairs = pairs[0].union(pairs[1]).union(pairs[2]).union(pairs[3])
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return best(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")).union(terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and which terms set them apart."""
    return source_divergence(read_documents(spark, data_dir))
