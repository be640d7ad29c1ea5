"""Each text operator against a plain version of what it computes."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import pickle
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardpulse.llm import (
    decontaminate,
    language,
    language_model,
    licences,
    line_quality,
    near_duplicates,
    packing,
    quality_model,
    repeated_passages,
    token_counts,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SPACES = r"[^\x20\x09-\x0D]+"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups(docs, rows, size):
    sets = {}
    for i, text in rows:
        words = re.findall(SPACES, lowered(text))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(near_duplicates.near_duplicate_groups(docs, words=size))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert group[22] == group[23] == 20


def test_large_group_of_near_copies(spark):
    # Made-up copies: 700 texts, each with one word of its own.
    words = [f"w{k}" for k in range(120)]
    rows = [(i, " ".join([*words[: i % 120], f"own{i}", *words[i % 120 + 1 :]])) for i in range(700)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def brute_force_groups(texts, size=5):
    """The smallest id that each text reaches over pairs that share 80 % of their runs of words."""
    sets = [frozenset(zip(*(t.split()[k:] for k in range(size)))) for t in texts]
    places = {}
    runs = np.zeros((len(sets), len(set().union(*sets))), dtype=np.float32)
    for i, found in enumerate(sets):
        runs[i, [places.setdefault(x, len(places)) for x in found]] = 1
    shared, n = runs @ runs.T, runs.sum(axis=1)
    links = 100 * shared >= 80 * (n[:, None] + n - shared)
    group = np.arange(len(sets))
    while (lower := np.where(links, group, len(sets)).min(axis=1)).tolist() != group.tolist():
        group = lower
    return group.tolist()


def test_changed_texts_join_a_large_group(spark):
    # Made-up pages: 1,000 that differ in two fields, and 40 whose body is changed as well.
    body, texts = [f"w{k}" for k in range(300)], []
    for i in range(1040):
        words = [f"day{i % 30}", *body, f"id{i}"]
        if i >= 1000:
            at = 7 * (i - 1000) % 260
            words[at + 1 : at + 26 + i % 5] = [f"new{i}x{k}" for k in range(25 + i % 5)]
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == brute_force_groups(texts)


@pytest.mark.parametrize("pages, short", [(400, 5), (1000, 5), (1500, 900)])
def test_short_pages_of_a_large_group(spark, pages, short):
    # Made-up pages of one template, each with words of its own; the short ones come last and lack one of five sections.
    sections, texts = [[f"s{k}w{j}" for j in range(24)] for k in range(5)], []
    for i in range(pages + short):
        own = [f"own{i}x{k}" for k in range(6)]
        lacking = i % 5 if i >= pages else None
        texts.append(" ".join([w for k, section in enumerate(sections) if k != lacking for w in section] + own))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    groups = [r.component_id for r in found.orderBy("doc_id").collect()]
    assert groups == brute_force_groups(texts) and len(set(groups)) == 6


def test_pairs_among_pages_of_one_template(spark):
    # Made-up pages: 3,000 with one template, too different to be copies; each has one partner that shares part of its own words.
    template, texts = [f"w{k}" for k in range(200)], []
    for i in range(3000):
        own = [f"own{i}x{k}" for k in range(30)]
        own[:14] = [f"pair{i // 2}x{k}" for k in range(14)]
        texts.append(" ".join([*template, *own]))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    groups = [r.component_id for r in found.orderBy("doc_id").collect()]
    assert groups == brute_force_groups(texts) == [i - i % 2 for i in range(3000)]


@pytest.fixture(scope="module")
def long_pages(spark):
    # Made-up pages: 500 with one template, too different to be copies; each has one partner that shares 18 of its 260 own words.
    template, texts = [f"w{k}" for k in range(2000)], []
    for i in range(500):
        own = [f"pair{i // 2}x{k}" for k in range(18)] + [f"own{i}x{k}" for k in range(242)]
        texts.append(" ".join([*template, *own]))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_long_pages_that_share_little_beside_their_template(long_pages):
    found = near_duplicates.near_duplicate_groups(long_pages)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [i - i % 2 for i in range(500)]


def test_the_pipeline_keeps_one_page_of_each_pair(spark, long_pages):
    kept = corpus_pipeline.near_duplicates(spark, long_pages, "").select("doc_id").orderBy("doc_id").collect()
    assert [r.doc_id for r in kept] == list(range(0, 500, 2))


def test_a_large_group_that_no_single_part_connects(spark, monkeypatch):
    # Made-up texts: a chain in which each resembles only the next few, so that parts of a node find some of the links only.
    monkeypatch.setattr(near_duplicates, "PART", 20)
    texts = [" ".join(f"w{k}" for k in range(2 * i, 2 * i + 100)) for i in range(150)] + [" ".join(f"v{k}" for k in range(40))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == brute_force_groups(texts) == [0] * 150 + [150]


def test_language_scores_take_little_memory():
    counts = {f"word{i}": np.array([i, 1.0, 2.0]) for i in range(10_000)}
    assert len(pickle.dumps(language.log_shares(counts))) < 40 * len(counts)


def test_a_repeated_row_stays_once(spark, rows):
    text = dict(rows)[20]
    twice = spark.createDataFrame([(1, text), (1, text), (2, dict(rows)[3]), (3, None), (3, None)], "doc_id long, text string")
    found = repeated_passages.without_repeats(near_duplicates.without_near_duplicates(twice)).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, text), (2, dict(rows)[3]), (3, None)]


def test_token_counts_match_a_unigram_tokenizer(docs, rows):
    from tokenizers import models

    scores = token_counts.piece_scores(VOCABULARY)
    plain = Tokenizer(models.Unigram([("<unk>", -1000.0), *scores.items()], unk_id=0))
    found = by_id(token_counts.count_tokens(docs, VOCABULARY))
    for i, text in rows:
        if i != 36:  # it has characters outside the vocabulary
            words = (text or "").split()
            assert found[i].n_words == len(words)
            assert found[i].n_tokens == sum(len(e.ids) for e in plain.encode_batch([token_counts.MARK + w for w in words]))


@pytest.mark.parametrize("large", [3, 20_000])
def test_repeated_bytes(docs, rows, large, monkeypatch):
    monkeypatch.setattr(repeated_passages, "LARGE_BUCKET", large)
    data = {i: (t or "").encode() for i, t in rows}
    times = collections.Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    found = by_id(repeated_passages.remove_repeats(docs))
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if times[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\x01" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert tuple(found[i])[1:5] == (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()), i
    assert found[20].n_removed == len(data[20])


def test_licences(spark):
    texts = [
        "All Rights RESERVED. cc-by, all rights reserved",
        "Licensed under CC BY-NC 4.0; GNU General Public License",
        "general license public reserved rights",
        "Permission is hereby granted, free of charge, to each person obtaining a copy of this software",
        None,
    ]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in found] == [
        (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved"),
        (11, 2, 2, 8, "cc-by,gpl", "cc-by,cc-by-nc,gpl"),
        (5, 0, None, None, "", ""),
        (16, 0, None, None, "", "mit"),
        (0, 0, None, None, "", ""),
    ]
    assert [r.score for r in found] == [1.0, 1.0, 0.0, 15 / 16, 0.0]


def test_line_rules(docs, rows):
    found = by_id(line_quality.clean_lines(docs))
    for i, text in rows:
        text = text or ""
        words = re.findall(SPACES, text)
        times = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if times[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(SPACES, x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again),
        ), i
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert found[0].kept and not found[34].kept and not found[35].kept


def test_likelihoods(docs, rows):
    model, counts = language_model.fit_words(docs.where("doc_id < 30"), common_words=40, network_words=20)
    found = by_id(language_model.score_texts(docs, model, counts))
    words = {i: [*lowered(t).encode().split(), b""] for i, t in rows}
    known = collections.Counter(w for i, x in words.items() if i < 30 for w in x)
    total = sum(known.values()) + len(known) + 1
    for i, x in words.items():
        assert (found[i].n_tokens, found[i].n_known) == (len(x), sum(w in known for w in x))
        assert math.isclose(found[i].base_score, sum(math.log10((known[w] + 1) / total) for w in x), rel_tol=1e-9)
        assert found[i].score < 0
    twice = language_model.score_texts(docs.union(docs.where("doc_id = 20")), model, counts).where("doc_id = 20").collect()
    assert [(r.n_tokens, r.n_known) for r in twice] == [found[20][1:3]] * 2
    assert all(math.isclose(r.base_score, found[20].base_score, rel_tol=1e-9) for r in twice)


def test_word_names_tell_words_apart(rows):
    # Made-up words of all lengths beside the odd rows; the last text is longer than a block.
    texts = [t for _, t in rows] + [" ".join("x" * n + c for n in range(150) for c in "aB\0"), "\t one\x0bTWO\x85three\u3000 " * 9000]
    names, words = list(language_model.tokens_by_text(texts, lambda x: x)), [[*lowered(t).encode().split(), b""] for t in texts]
    assert [len(x) for x in names] == [len(x) for x in words]
    pairs = {(int(n), w) for x, y in zip(names, words) for n, w in zip(x, y)}
    assert len(pairs) == len({n for n, _ in pairs}) == len({w for _, w in pairs})
    assert all(language_model.word_name(w) == n for n, w in pairs)


def test_ranks_of_new_words_take_little_time(spark):
    model, _ = language_model.fit_words(spark.createDataFrame([(1, "one two")], "doc_id long, text string"))
    texts, places = [" ".join(f"word{i}x{k}" for k in range(300_000)) for i in range(5)], model.places()

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    split = min(seconds(lambda: set(text.encode().lower().split())) for text in texts)
    assert min(seconds(lambda: language_model.tokens(text, places)) for text in texts) < 2 * split


def test_text_scores_equal_a_plain_pass(docs, rows):
    model, counts = language_model.fit_words(docs.where("doc_id < 30"), common_words=100, network_words=60)
    found, w = by_id(language_model.score_texts(docs, model, counts)), model.network.weights
    known = collections.Counter(x for i, t in rows if i < 30 for x in [*lowered(t).encode().split(), b""])
    ids = {word: i for i, (word, _) in enumerate(sorted(known.items(), key=lambda x: (-x[1], language_model.word_name(x[0])))[:60])}
    outside = {k: n for k, n in known.items() if k not in ids}
    shares = lambda logits: logits - np.logaddexp.reduce(logits)
    for i, text in [x for x in rows if len(x[1] or "") < 2000][:40]:
        state, last, total = np.zeros((1, language_model.UNITS), dtype=np.float32), 61, 0.0
        for word in [*lowered(text).encode().split(), b""]:
            state, k = model.network.step(state, np.array([last]))[0], ids.get(word, 60)
            group = k // language_model.CLASS_WORDS if k < 60 else len(w["words"])
            total += shares(state[0] @ w["classes"] + w["class_bias"])[group]
            if k < 60:
                total += shares(state[0] @ w["words"][group] + w["word_bias"][group])[k % language_model.CLASS_WORDS]
            else:
                total += math.log((outside.get(word, 0) + 1) / (sum(outside.values()) + len(outside) + 1))
            last = k
        assert math.isclose(found[i].score, total / math.log(10), rel_tol=1e-4)


def test_network_learns_from_all_documents(spark):
    # Made-up texts in which each word tells the next one; copies of the network share them.
    circle = "one two three four five six seven eight nine ten".split()
    texts = [(i, " ".join((circle * 30)[i % 10 : i % 10 + 200])) for i in range(600)]
    model, _ = language_model.fit_words(spark.createDataFrame(texts, "doc_id long, text string").repartition(4))
    before = language_model.Network.start(np.sort(model.counts)[::-1], 0)
    language_model.train_network(model, spark.createDataFrame(texts, "doc_id long, text string").repartition(4), learner_words=40_000)
    places = model.places()
    ids = lambda: iter([(0, language_model.tokens(texts[3][1], places))])
    assert next(model.network.score(ids()))[1] > 0.5 * next(before.score(ids()))[1]


def test_network_slopes():
    net = language_model.Network.start(np.array([50] * 60), 20)
    rng = np.random.default_rng(0)
    net.weights = {k: x.astype(float) + (k != "word_bias") * rng.normal(0, 0.3, x.shape) for k, x in net.weights.items()}
    read = rng.integers(0, 62, (6, 4))
    args = rng.normal(0, 0.5, (4, language_model.UNITS)), read, np.vstack([read[1:], [[1, 2, 60, 3]]])
    slopes = net.window_slopes(*args)[0]
    for name, weight in net.weights.items():
        at = tuple(np.argwhere(np.abs(slopes[name]) > 1e-4)[0])
        loss = []
        for change in (1e-5, -2e-5):
            weight[at] += change
            loss.append(net.window_slopes(*args)[2])
        weight[at] += 1e-5
        assert math.isclose((loss[0] - loss[1]) / 2e-5, slopes[name][at], rel_tol=1e-4)


def test_packing_is_a_round_trip(docs, rows):
    path = packing.default_tokenizer()
    pieces = packing.pack(docs, path, window=256, shard_bytes=50_000).collect()
    plain = Tokenizer.from_file(path)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for i, t in rows}
    place = dict.fromkeys(ids, 0)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == place[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        place[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert place == {i: len(x) for i, x in ids.items()}
    end = collections.Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in end.values())


def test_neighbours_are_those_of_plain_bm25():
    # Made-up ids: some in nearly every document, most in few; one document is an end id alone.
    rng = np.random.default_rng(3)
    ids = [np.append((rng.pareto(0.7, rng.integers(1, 90)) * 3).astype("<u2") % 600, 1).astype("<u2") for _ in range(120)] + [np.array([1], dtype="<u2")]
    index, used = packing.Neighbours(ids), np.arange(121) % 5 == 0
    spread, mean = collections.Counter(t for x in ids for t in set(x.tolist())), sum(map(len, ids)) / len(ids)
    assert any(n > 60 for n in spread.values()) and 0 in spread
    for seed in (0, 7, 120):
        scores = {}
        for doc in np.nonzero(~used)[0].tolist():
            times = collections.Counter(ids[doc].tolist())
            rarity = {t: math.log(1 + (121 - spread[t] + 0.5) / (spread[t] + 0.5)) for t in set(ids[seed].tolist())}
            scores[doc] = sum(w * times[t] * 2.2 / (times[t] + 1.2 * (0.25 + 0.75 * len(ids[doc]) / mean)) for t, w in rarity.items())
        found = index.nearest(seed, used).tolist()
        assert sorted(found) == sorted(d for d, x in scores.items() if x > 0)
        assert all(scores[a] >= scores[b] - 1e-4 for a, b in zip(found, found[1:]))


def test_related_texts_are_packed_together(spark):
    # Made-up texts on 40 subjects, each with words of its own among common ones.
    rng = np.random.default_rng(1)
    common, own = [f"{a}{b}" for a in "bdfgklmn" for b in "aeiou"], "quartz violin harbor pepper zebra glacier tariff helium orchid falcon".split()
    texts = []
    for i in range(800):
        subject = [f"{own[i % 40 % 10]} {own[(i % 40 // 10 + i % 40 + 1) % 10]}", f"{(i % 40) * 7919 + 100003}"]
        texts.append((i, " ".join(rng.permutation([*rng.choice(common, 60), *subject * 10]))))
    found = packing.pack(spark.createDataFrame(texts, "doc_id long, text string"), packing.default_tokenizer(), 1024, 20_000).collect()
    sequences = collections.defaultdict(set)
    for r in found:
        sequences[r.sequence_id].add(r.doc_id)
    pairs = [(a % 40, b % 40) for docs in sequences.values() for a in docs for b in docs if a < b]
    assert sum(a == b for a, b in pairs) > 0.3 * len(pairs)


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    path = packing.default_tokenizer()
    encoder, plain = packing.Encoder(path), Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    spaces = "\u00a0x\u2003y \u2028 z\r\n \t end  "
    for text in ["", " ", "  two  gaps\n\n", "I'll DON'T 's", "<|endoftext|> a", spaces, "漢字 é́ 😀 ²½ \x00", "a" * 5000, "\n" * 5000 + "b"]:
        found = np.frombuffer(encoder.encode(text), dtype=encoder.width).tolist()
        assert found == [*plain.encode(text, add_special_tokens=False).ids, packing.END]


def test_benchmark_overlaps_allow_changed_words(spark, docs, rows):
    words = dict(rows)[3].split()
    # Made-up leaks: a passage of text 3 with two words changed, and other words.
    items = [("a", " ".join([*words[5:12], "changed", *words[13:17], "other", *words[18:25]])), ("b", "not in any of the texts at all " * 3), (None, "x"), ("c", None)]
    found = decontaminate.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start_word, r.n_words, r.n_equal) for r in found] == [(3, "a", 5, 20, 18)]


def test_short_benchmark_items_are_found_with_changed_words():
    for n in range(6, 12):
        words = [f"word{i}" for i in range(n)]
        index = decontaminate.Index([("item", " ".join(words))])
        for changed in itertools.combinations(range(n), n // 5):
            text = ["before", *("other" if i in changed else w for i, w in enumerate(words)), "after"]
            found = list(index.overlaps(np.array([index.words.get(w, 0) for w in text]), 12, 0.8))
            assert found == [("item", 1, n, n - len(changed))], (n, changed)


def test_languages(spark):
    said = {"en": "the cat and the dog were with that man", "de": "der hund und die katze waren nicht mit dem mann"}
    rows = [(k, text, lang) for k in range(6) for lang, text in said.items()] + [(99, None, "en"), (98, "x", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tried = spark.createDataFrame([(1, "und der katzen"), (2, "That dogs WITH"), (3, "12 ²"), (4, None)], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict_languages(tried, model).orderBy("doc_id").collect()] == ["de", "en", "und", "und"]


def test_texts_stay_where_no_language_is_named(spark):
    texts = [(1, "the cat"), (2, "12 ² $"), (3, None), (4, ""), (5, "3 漢"), (6, "1\nº")]
    found = language.with_known_language(spark.createDataFrame([(*x, None) for x in texts], "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in found.collect()) == [1, 5, 6]


def test_quality(spark, docs, rows):
    good = [(1000 + i, t) for i, t in rows if t and len(t.split()) > 40 and i < 30]
    bad = [(2000 + i, " ".join(w.upper() + "!!" for w in t.split())) for i, t in good]
    seen = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 2000)) for i, _ in good + bad] + [(5, None)], "doc_id long, quality int")
    model = quality_model.fit_quality(seen, labels)
    scores = by_id(quality_model.score_quality(seen, model))
    assert min(scores[i].score for i, _ in good) > 0.5 > max(scores[i].score for i, _ in bad)
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, model).collect())


def test_empty_tables(spark, docs, empty):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    words, counts = language_model.fit_words(empty)
    results = [
        near_duplicates.near_duplicate_groups(none),
        token_counts.count_tokens(none, VOCABULARY),
        repeated_passages.remove_repeats(none),
        licences.scan_licences(none),
        language_model.score_texts(none, words, counts),
        packing.pack(none, packing.default_tokenizer()),
        language.predict_languages(none, language.fit_languages(none)),
        line_quality.clean_lines(none),
        decontaminate.benchmark_overlaps(none, items),
        quality_model.score_quality(none, quality_model.fit_quality(none, labels)),
    ]
    assert all(df.collect() == [] for df in results)
    # Models that have learned nothing still score.
    assert language_model.score_texts(docs, words, counts).count() == docs.count()
    assert decontaminate.benchmark_overlaps(docs, items).count() == 0
    assert {r.lang_pred for r in language.predict_languages(docs, language.fit_languages(none)).collect()} == {"und"}


def test_filters_keep_all_columns(docs):
    assert near_duplicates.without_near_duplicates(docs).columns == docs.columns
    found = by_id(repeated_passages.without_repeats(docs))
    assert list(next(iter(found.values())).asDict()) == docs.columns
    assert 20 not in found and 0 in found and found[30].text is None
