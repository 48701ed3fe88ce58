"""Sketch-based near duplicates against a brute-force version, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from eventlearn.llm import bottom_sketches

SCHEMA = "doc_id long, text string, row long, n long, key string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORDS.findall(text or "")]
        sets.append({tuple(w[j:j + size]) for j in range(max(len(w) - size + 1, 1))} if w else set())
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, x in enumerate(sets):
        for b in range(a):
            both = len(x & sets[b])
            if both and 100 * both >= percent * (len(x) + len(sets[b]) - both):
                label[root(a)] = root(b)
    names = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            names[root(i)] = min(doc_id, names.get(root(i), doc_id))
    return Counter((doc_id, len(sets[i]), names.get(root(i)), doc_id == names.get(root(i))) for i, (doc_id, _) in enumerate(rows))


def families(rng):
    """Families of copies with few and with many changes, some with a common passage; short, odd and repeated rows."""
    prose = lambda n: [f"w{rng.randrange(3_000)}" for _ in range(n)]
    passage, texts = prose(70), [None, "", " \t\n", "One", "one", "a b", "A  B", "word " * 90, " ".join(prose(6_000))]
    for size, copies, changes in [(200, 40, 6), (200, 60, 11), (90, 30, 3), (12, 9, 1), (30, 20, 1), (70, 25, 2)]:
        base = prose(size)
        for i in range(copies):
            words = list(base)
            for _ in range(rng.randrange(changes + 1)):
                words[rng.randrange(size)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(passage + words if size == 90 else words))
        texts += [" ".join(base) + " more", "More " + " ".join(base)]
    texts += [" ".join(passage + prose(60)) for _ in range(40)] + [" ".join(prose(25)) for _ in range(40)]
    rng.shuffle(texts)
    return [*enumerate(texts), (3, texts[3]), (None, "without an id"), (None, texts[9])]


@pytest.mark.parametrize("size, percent, side", [(3, 85, 4_000_000), (3, 85, 12_000), (5, 80, 12_000)])
def test_components_equal_brute_force(spark, monkeypatch, size, percent, side):
    monkeypatch.setattr(bottom_sketches, "SIDE", side)
    monkeypatch.setattr(bottom_sketches, "PARTNERS", 7)
    rows = families(random.Random(size))
    docs = spark.createDataFrame([(i, t, 1, 2, "k") for i, t in rows], SCHEMA)
    got = bottom_sketches.near_duplicates(docs, size, percent)
    assert Counter(map(tuple, got.collect())) == brute_force(rows, size, percent)


def test_no_documents(spark):
    assert bottom_sketches.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(2)
    for n in [7, 20, 55, 64, 65, 70, 80, 300, 2_000]:
        for _ in range(40):
            a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            more = np.unique(np.concatenate([a, rng.integers(0, 2**63, n * 100 // 85 - n).astype(np.uint64)]))
            keys = [set(bottom_sketches.key_values(s[: bottom_sketches.KEPT], len(s), 85).tolist()) for s in (a, more)]
            assert keys[0] & keys[1]
            assert bottom_sketches.may_be_similar(a[: bottom_sketches.KEPT], more[: bottom_sketches.KEPT], 85)
