"""The prefix trie against a brute-force version, on conversations made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

from eventlearn.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, x string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(talks):
    """``talks``: conversation id -> its turns."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = Counter(k[:-1] for k in members if k)
    rows = []
    for k, own in members.items():
        below = [n for n in members if n[: len(k)] == k]
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(k))
        rows.append((min(own), len(k), min(members[k[:-1]]) if k else None, len(own), children[k],
                     sum(not children[n] for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def result(df):
    return Counter(tuple(r) for r in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("height, span", [(2, 4), (8, 4096)])
def test_trie_equals_brute_force(spark, monkeypatch, height, span):
    monkeypatch.setattr(conversation_trie, "HEIGHT", height)
    monkeypatch.setattr(conversation_trie, "SPAN", span)
    rng = random.Random(4)
    # columns clash with names the operator uses; roles and texts are null or empty, one text is long
    talk = lambda n: [(rng.choice(["user", "", "bot"]), rng.choice(["a", "é", "", "word " * 9])) for _ in range(n)]
    long = talk(37)
    talks = {c: talk(rng.randrange(1, 5)) for c in range(-3, 60)}
    talks |= {100 + i: long[: rng.randrange(20, 38)] + talk(i % 3) for i in range(12)}
    talks |= {2**62 + i: long[:9] for i in range(5)}
    talks[7] = [("user", "x" * 100_000)]
    empty = {500: [], 501: []}
    rows = [(c, None if t == 0 else t, role or None, text or None, 3, "x")
            for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 3, "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in (500, 501, 7, None)], "conv_id long")
    assert result(conversation_trie.prefix_trie(turns, ids)) == brute_force(talks | empty)


def test_repeated_turns_count_and_order_is_settled(spark):
    rows = [(c, 1, "user", text, 0, "") for c in (1, 2) for text in ("b", "a", "b")]
    got = [result(conversation_trie.prefix_trie(spark.createDataFrame(r, SCHEMA))) for r in (rows, rows[::-1])]
    assert got[0] == got[1] and sorted(r[1] for r in got[0]) == [0, 1, 2, 3] and all(r[3] == 2 for r in got[0])


def test_no_conversations_make_no_nodes(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(none).count() == 0
    ids = spark.createDataFrame([(4,)], "conv_id long")
    assert result(conversation_trie.prefix_trie(none, ids)) == brute_force({4: []})
