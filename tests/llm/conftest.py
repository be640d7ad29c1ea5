"""Small documents for the text operators, odd rows included."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in ["", "ran", "sto", "vel", "wit", "zem", "dor"]]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if k % 12 == 11 else "") for k in range(n))


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text) made up for the tests: nulls, blanks, copies, a long text, and ordinary prose."""
    out = [(i, prose(i, 60 + i)) for i in range(12)]
    base = prose(100, 150)
    words = base.split()
    out += [(20, base), (21, base), (22, " ".join([*words[:70], "changed", *words[71:]])), (23, base.upper())]
    out += [(30, None), (31, ""), (32, " \n\t "), (33, "one"), (34, "$$$ ### 123"), (35, "a " * 400), (36, "É ß ſ K 漢字 \U0001f600 x\x00y")]
    out += [(40, prose(200, 30_000)), (41, prose(300, 40) + " " + base + " " + prose(301, 40))]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with columns that bear the names operators use themselves."""
    extra = [(i, t, "en" if i % 2 else None, 7, "x", True, 1.5) for i, t in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, lang string, component int, node string, kept boolean, score double")


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
