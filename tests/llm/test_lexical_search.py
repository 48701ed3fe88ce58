"""Ranked search against a brute-force version, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from eventlearn.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERMS.findall(text or "")]


def brute_force(docs, items):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    full = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, Counter()).update(terms(text))
    rows = set()
    for item, own in asked.items():
        scores = []
        for i, c in counts:
            m = 25 + 75 * c.total() * full // total if total else 0
            score = sum(k * math.floor(1000 * math.log((2 * full + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, k in own.items() if c[t])
            scores.append((-score, i is not None, i))
        best = sorted(s for s in scores if s[0] < 0)[:10]
        rows |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("shelf, rack", [(4096, 256), (16, 2)])
def test_ranks_equal_brute_force(spark, monkeypatch, shelf, rack):
    monkeypatch.setattr(lexical_search, "SHELF", shelf)
    monkeypatch.setattr(lexical_search, "RACK", rack)
    rng = random.Random(6)
    words = [f"{c}{i}" for c in "aBé漢" for i in range(60)]
    prose = lambda n: " ".join(words[int(len(words) * rng.random() ** 3)] + rng.choice(["", ".", "\n", "-x"]) for _ in range(n))
    texts = [None, "", "... !", "a0 " * 500, "A0", "a0\x00b1\x7fé", prose(5_000), *[prose(rng.randrange(1, 80)) for _ in range(300)]]
    texts += texts[-20:]  # ties
    docs = [*((i * 7 - 50, t) for i, t in enumerate(texts)), (None, prose(20))]
    items = [(i, prose(25)) for i in range(9)] + [(20, None), (21, "nowhere"), (22, "A0 a0 a0"), (None, prose(9)), (3, "a0 b1")]
    frames = [spark.createDataFrame([(i, t, 1, 2) for i, t in rows], f"{name} long, text string, n long, item long")
              for name, rows in (("doc_id", docs), ("item_id", items))]
    got = [tuple(r) for r in lexical_search.best_documents(*frames).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(docs, items)


def test_no_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.best_documents(docs.where("doc_id = 2"), items).count() == 0
