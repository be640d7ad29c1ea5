"""Licence notices in texts, found through the positions of their rarest words.

Each notice is a template of words with a mandatory key phrase. The rarest
words of a template in the corpus lead to the places where it may stand: the
word's position in the file less its position in the template. Only there are
the other positions compared and the key phrase verified. Everything is built
from Spark SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import read_documents, texts

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    label: str
    words: str
    key: str = ""  # the mandatory phrase; empty: all the words


# Phrases that name a licence or reserve rights, matched word for word.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
# Sentences of common licences; a place may differ in some words but not in the key phrase.
NOTICES = (
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright", "possible under law"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu", "redistribute it and or modify it"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
)


def lowered_words():
    """Words of a text with A-Z lower-cased; null reads as empty."""
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(text, BETWEEN_WORDS, -1), "")


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of the given words occurs; one row a word reaches the driver."""
    found = texts(docs).select(F.explode(F.array_intersect(lowered_words(), F.array(*map(F.lit, words)))).alias("word"))
    return dict(found.groupBy("word").count().collect())


def scan_licences(docs: DataFrame, phrases=PHRASES, notices=NOTICES, min_share: float = 0.8, rare: int = 2) -> DataFrame:
    """Per document: doc_id, n_words, the places of the phrases, and labels.

    ``n_base``, ``first_word`` and ``last_word`` are the number, the smallest
    and the largest start of the places where a phrase of ``phrases`` stands
    (starts are null without a place). ``base_labels`` has their labels;
    ``labels`` also those of ``notices`` found with the key phrase whole and at
    least ``min_share`` of all words in place. ``score`` is the best share, 0
    without a label. A null or empty text has no words and no labels.

    A notice is looked up by its ``rare`` rarest words in the corpus, and by
    all words of its key phrase that are as rare as those; a phrase by its
    rarest word.
    """
    frequency = word_frequencies(docs, sorted({w for n in (*phrases, *notices) for w in n.words.split()}))
    templates, postings = [], {}
    for number, notice in enumerate((*phrases, *notices)):
        words, key = notice.words.split(), (notice.key or notice.words).split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        # The key phrase is always whole, so its rarest words find every place.
        by_rarity = sorted(range(at, at + len(key)), key=lambda i: (frequency.get(words[i], 0), i))
        for i in by_rarity[: rare if notice.key else 1]:
            postings.setdefault(words[i], []).append((number, i))
        templates.append(
            F.struct(
                F.lit(notice.label).alias("label"),
                F.lit(number < len(phrases)).alias("base"),
                F.array(*map(F.lit, words)).alias("words"),
                F.lit(at).alias("key_at"),
                F.array(*map(F.lit, key)).alias("key"),
            )
        )
    anchors = F.array(*map(F.lit, sorted(postings)))
    lookup = F.create_map(
        *[
            x
            for word, found in postings.items()
            for x in (F.lit(word), F.array(*[F.struct(F.lit(t).alias("template"), F.lit(i).alias("offset")) for t, i in found]))
        ]
    )
    known = F.array(*templates)
    step = texts(docs).select("doc_id", lowered_words().alias("words"))
    # Words of the index with their positions, then the starts they point to.
    hits = F.filter(
        F.transform("words", lambda word, i: F.when(F.array_contains(anchors, word), F.struct(word.alias("word"), i.alias("at")))),
        lambda hit: hit.isNotNull(),
    )
    starts = F.flatten(
        F.transform(
            hits,
            lambda hit: F.transform(
                F.element_at(lookup, hit["word"]),
                lambda p: F.struct(p["template"].alias("template"), (hit["at"] - p["offset"]).alias("start")),
            ),
        )
    )
    step = step.withColumn("starts", F.when(F.arrays_overlap("words", anchors), F.array_distinct(starts)))
    in_place = lambda c: F.aggregate(
        F.transform(F.get(known, c["template"])["words"], lambda w, i: F.coalesce(F.get("words", c["start"] + i) == w, F.lit(False)).cast("int")),
        F.lit(0),
        lambda n, x: n + x,
    )
    has_key = lambda c: (c["start"] + F.get(known, c["template"])["key_at"] >= 0) & (
        F.slice("words", F.greatest(c["start"] + F.get(known, c["template"])["key_at"], F.lit(0)) + 1, F.size(F.get(known, c["template"])["key"]))
        == F.get(known, c["template"])["key"]
    )
    places = F.transform(
        F.filter("starts", has_key),
        lambda c: F.struct(
            F.get(known, c["template"])["label"].alias("label"),
            F.get(known, c["template"])["base"].alias("base"),
            c["start"].alias("start"),
            (in_place(c) / F.size(F.get(known, c["template"])["words"])).alias("share"),
        ),
    )
    step = step.withColumn("places", F.filter(F.coalesce(places, F.array()), lambda p: p["share"] >= min_share))
    base = F.filter("places", lambda p: p["base"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")
    start = F.transform(base, lambda p: p["start"].cast("long"))
    return step.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"),
        joined(base).alias("base_labels"),
        joined("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, to sort texts by how they may be used."""
    return scan_licences(read_documents(spark, data_dir))
