"""Filter audit, source divergence and vector search against plain versions of what they compute."""

from __future__ import annotations

import collections
import itertools
import re

import numpy as np
import pytest

from cardpulse.llm import filter_audit, source_divergence, vector_search

SPACES = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def sourced(spark, rows):
    """The shared rows over a few sources and languages, with copies, capitals and symbols made up for the test."""
    loud = " ".join(f"Word{k} AND" for k in range(150))
    rows = rows + [(50 + k, rows[5][1]) for k in range(7)] + [(60, loud), (61, loud), (62, "cost $5"), (63, "word " * 300)]
    places = [(i, t, (None, "en", "de")[i % 3 if i < 50 else 1], ("a", None, "b", "c")[i % 4], i) for i, t in rows]
    return places, spark.createDataFrame(places, "doc_id long, text string, lang string, source string, failed int")


def plain_audit(rows, good, toxic):
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = collections.defaultdict(list)
    for i, text, _, source, _ in rows:
        text = text or ""
        words = re.findall(SPACES, text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words)}
        fails["C"] = 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)
        fails["D"], fails["E"] = bool(re.search(r"[#$%&*|]", text)), first[text] < i
        parts[source or ""].append((i, {name for name in fails if fails[name]}))
    out = set()
    for part, docs in parts.items():
        steps = {}
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                failing = sum(name in fails for _, fails in docs)
                alone = sum(fails == {name} for _, fails in docs)
                lost = [sum(i in marked for i, _ in gone) for marked in (good, toxic)]
                steps[order, step] = (len(left), len(gone), failing - len(gone), alone, *lost)
        credit = collections.Counter()
        for (order, step), row in steps.items():
            credit[order[step - 1]] += row[1]
        out |= {(part, order, step, *row, credit[order[step - 1]]) for (order, step), row in steps.items()}
    return out


def test_filter_interactions(spark, sourced):
    rows, docs = sourced
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 64, 3)] + [(3, 0, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, labels)
    good, toxic = ({i for i in range(0, 64, 3) if test(i)} for test in (lambda i: i % 2, lambda i: i % 5 == 0))
    assert {tuple(r) for r in found.collect()} == plain_audit(rows, good, toxic)
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0


def test_repeated_rows_are_no_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (1, "x", "t"), (2, "x", "t")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1")
    assert {(r.part, r.kept, r.removed) for r in found.collect()} == {("s", 2, 0), ("t", 1, 1)}


def plain_divergence(rows):
    docs = [(lang or "", source or "", re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")) for _, text, lang, source, *_ in rows]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    out = set()
    for lang in {d[0] for d in docs}:
        own = [(source, [lower(t) for t in terms]) for name, source, terms in docs if name == lang]
        spread = collections.Counter(t for _, terms in own for t in set(terms))
        kept = [t for t in spread if spread[t] >= 3]

        def shares(source):
            times = collections.Counter(t for s, terms in own if source in (None, s) for t in terms if spread[t] >= 3)
            total = sum(times.values())
            return {t: 1 + 10**9 * (times[t] + 1) // (total + len(kept)) for t in kept}, times

        whole, _ = shares(None)
        by_source = {s: shares(s) for s, _ in own}
        gap = lambda p, q: (p - q) ** 2 // q
        for source, (p, times) in by_source.items():
            pairs = [(other, sum(gap(p[t], q[t]) for t in kept)) for other, (q, _) in by_source.items() if other != source]
            terms = [(t, gap(p[t], whole[t])) for t in kept if times[t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, *x, k) for k, x in enumerate(found, 1) if part == "pair" or k <= 200}
    return out


def test_source_divergence(sourced):
    rows, docs = sourced
    found = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert set(found) == plain_divergence(rows)
    assert len(found) == len(set(found)) and {f[2] for f in found} == {"pair", "term"}
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_language_without_shared_terms(spark):
    docs = spark.createDataFrame([(1, "x", "en", "s"), (2, None, "en", "t")], "doc_id long, text string, lang string, source string")
    found = {tuple(r) for r in source_divergence.source_divergence(docs).collect()}
    assert found == {("en", "s", "pair", "t", 0, 1), ("en", "t", "pair", "s", 0, 1)}


def plain_matches(vectors, asked, k):
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in vectors}
    out = set()
    for q in asked:
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_best_matches(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 700)
    random = np.random.default_rng(5)
    centres = random.normal(size=(9, 12))
    values = (centres[random.integers(0, 9, 2000)] + spread * random.normal(size=(2000, 12))).astype(np.float32)
    values[100:400] = values[99]
    vectors = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(5000, None), (5001, [None] * 12), (5002, [float("nan")] * 12), (5003, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = vector_search.best_matches(table, table.where("vec_id % 100 = 0"), k=5)
    assert {tuple(r) for r in found.collect()} == plain_matches(vectors, range(0, 2000, 100), 5)


def test_few_stop_early(spark):
    # Only near vectors can be among the best of a query, so most blocks are never scored in full.
    random = np.random.default_rng(6)
    vectors = np.floor(256 * random.normal(size=(5000, 8)))
    left = dict(vector_search.SortedLists(vectors).candidates(vectors[:50], 5))
    assert len(left) == 50 and np.mean([len(x) for x in left.values()]) < 0.2 * len(vectors)


def test_few_and_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [0.5, -1.0]), (3, [1e30, 0.0]), (4, [7.0]), (5, []), (1, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.best_matches(table, table).collect()
    scores = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert scores == {
        (1, 1): (3, 2**63 - 1), (1, 2): (2, 256 * 128 - 512 * 256),
        (2, 1): (3, 2**63 - 1), (2, 2): (1, -98304), (2, 3): (1, -98304),
        (3, 1): (1, 2**63 - 1), (3, 2): (1, 2**63 - 1), (3, 3): (2, 2**63 - 1),
    }
    assert vector_search.best_matches(table.limit(0), table.limit(0)).count() == 0
