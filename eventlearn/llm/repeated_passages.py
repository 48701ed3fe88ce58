"""Substring deduplication with suffix trees that are split by prefix.

A passage repeats where two suffixes of the corpus share their first ``WINDOW`` words.  The suffixes
are sorted into trees: each tree holds all suffixes that begin with one prefix, and prefixes are as
long as it takes for a tree to fit a task's memory (``PREFIX`` words, or the whole window where too
many suffixes share those).  In a tree, nodes at least ``WINDOW`` words deep with two leaves or more
are the repeats.

Edges are named by 64-bit hashes of their words, so a suffix is two numbers.  Most suffixes never
reach a tree: a repeated window repeats its anchor too, the ``ANCHOR`` neighbouring words of the
window with the smallest hash, and anchors are few.  Documents live in blocks.  A block sends each
window once, however often it holds it, and hears which ones repeat; so a passage in a third of all
documents costs a tree one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.storage import read_table
from eventlearn.llm.words import hashed_words, inside, mixed, runs, small_batches, utf8

WINDOW, PREFIX, ANCHOR = 35, 12, 8
#: Words in a block, and suffixes in a tree, about.
BLOCK_WORDS, TREE_SUFFIXES = 500_000, 1_000_000
_ONE = np.uint64(1)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, first edge and second edge of every window that lies in one text."""
    words, bounds = hashed_words(texts)
    at = np.flatnonzero(inside(bounds, WINDOW))
    return at, runs(words, PREFIX)[at], runs(words, WINDOW - PREFIX)[at + PREFIX]


def _anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window that lies in one text: its place and its hash."""
    words, bounds = hashed_words(texts)
    grams = runs(words, ANCHOR)
    place, span, width = np.arange(len(grams)), 1, WINDOW - ANCHOR + 1
    while span < width:  # the smallest of 2, 4, 8 ... neighbours; the first of equals
        step = min(span, width - span)
        left, right = place[:-step], place[step:]
        place = np.where(grams[right] < grams[left], right, left)
        span += step
    place = place[np.flatnonzero(inside(bounds, WINDOW))]
    return place, grams[place]


def _once(keys: np.ndarray) -> np.ndarray:
    """Distinct keys; the last bit tells whether a key came more than once."""
    found, n = np.unique(keys & ~_ONE, return_counts=True)
    return found | (n > 1).astype(np.uint64)


def _long(a: np.ndarray) -> pa.Array:
    return pa.array(a.view(np.int64))


def _heavy_prefixes(docs: DataFrame) -> tuple[int, dict[int, int]]:
    """The number of words, and into how many trees each crowded bucket of prefixes is split."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(1 << 16, np.int64), 0
        for batch in small_batches(batches):
            words, bounds = hashed_words(utf8(batch.column(0)))
            total += len(words)
            first = runs(words, PREFIX)[inside(bounds, PREFIX)]
            seen += np.bincount((first >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array([-1, *at], pa.int64()), pa.array([total, *seen[at]], pa.int64())],
                              ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {r["bucket"]: r["n"] for r in sums.where((F.col("bucket") < 0) | (F.col("n") > TREE_SUFFIXES)).collect()}
    return found.pop(-1, 0), {b: math.ceil(n / TREE_SUFFIXES) for b, n in found.items()}


def _shared(table: pa.Table) -> pa.Table:
    """Anchors that occur twice or more, for each block that has them."""
    keys = table["key"].to_numpy().view(np.uint64)
    bare = keys & ~_ONE
    found, place, n = np.unique(bare, return_inverse=True, return_counts=True)
    n = n + np.bincount(place, weights=(keys & _ONE).astype(float), minlength=len(found))
    keep = n[place] > 1
    return pa.table({"block": table["block"].filter(pa.array(keep)), "key": _long(bare[keep])})


def _deep_nodes(table: pa.Table) -> pa.Table:
    """Sort suffixes into a tree and return the windows at nodes with two leaves or more, for each block."""
    first = table["first"].to_numpy().view(np.uint64)
    second = table["second"].to_numpy().view(np.uint64)
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    bare = second & ~_ONE
    # neighbours in the sorted order that share both edges hang below one node of full depth
    with_next = (first[:-1] == first[1:]) & (bare[:-1] == bare[1:])
    leaf = (second & _ONE).astype(bool)
    if len(leaf):
        leaf[:-1] |= with_next
        leaf[1:] |= with_next
    return pa.table({"block": table["block"].take(pa.array(order[leaf])), "key": _long(mixed(first + bare)[leaf])})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_removed`` and ``kept_text``, the words that stay.

    A word goes if any window of ``WINDOW`` words over it also starts elsewhere, in another or in the
    same document.  Kept words are joined by one space.  A null or empty text has no words; texts
    shorter than the window stay whole.  Rows that repeat a document lose all its windows.
    """
    total, heavy = _heavy_prefixes(docs)
    blocks, trees = total // BLOCK_WORDS + 1, total // TREE_SUFFIXES + 1
    homes = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def anchors(key: tuple, group: pa.Table) -> pa.Table:
        place, grams = _anchors(utf8(group["text"]))
        keys = _once(grams[np.flatnonzero(np.diff(place, prepend=-1))])
        return pa.table({"part": pa.array((keys >> np.uint64(20)).astype(np.int64) % trees),
                         "key": _long(keys), "block": pa.array(np.full(len(keys), key[0].as_py()))})

    shared = (homes.groupBy("block").applyInArrow(anchors, "part long, key long, block long")
              .groupBy("part").applyInArrow(_shared, "block long, key long"))

    def suffixes(key: tuple, group: pa.Table, known: pa.Table) -> pa.Table:
        texts = utf8(group["text"])
        _, first, second = _windows(texts)
        likely = np.isin(_anchors(texts)[1] & ~_ONE, known["key"].to_numpy().view(np.uint64))
        first, second = first[likely], second[likely] & ~_ONE
        _, at, n = np.unique(mixed(first + second), return_index=True, return_counts=True)
        first, second = first[at], second[at] | (n > 1).astype(np.uint64)
        bucket = (first >> np.uint64(48)).astype(np.int64)
        branch = np.zeros(len(first), np.int64)
        for b, ways in heavy.items():
            in_b = bucket == b
            branch[in_b] = (second[in_b] >> np.uint64(8)) % np.uint64(ways)
        part = mixed((bucket + (branch << 16)).astype(np.uint64)) % np.uint64(trees * 4)
        return pa.table({"part": _long(part), "first": _long(first), "second": _long(second),
                         "block": pa.array(np.full(len(first), key[0].as_py(), np.int64))})

    repeated = (homes.groupBy("block").cogroup(shared.groupBy("block"))
                .applyInArrow(suffixes, "part long, first long, second long, block long")
                .groupBy("part").applyInArrow(_deep_nodes, "block long, key long"))

    def remove(group: pa.Table, known: pa.Table) -> pa.Table:
        texts = utf8(group["text"])
        at, first, second = _windows(texts)
        hit = at[np.isin(mixed(first + (second & ~_ONE)), known["key"].to_numpy().view(np.uint64))]
        words = [t.split() for t in texts]
        bounds = np.cumsum([0, *map(len, words)])
        cover = np.zeros(bounds[-1] + 1, np.int32)
        np.add.at(cover, hit, 1)
        np.subtract.at(cover, hit + WINDOW, 1)
        stays = np.cumsum(cover)[:-1] == 0
        kept = [b" ".join(compress(w, stays[a:b]) if not stays[a:b].all() else w)
                for w, a, b in zip(words, bounds[:-1], bounds[1:])]
        lost = np.concatenate([[0], np.cumsum(~stays)])
        return pa.table({"doc_id": group["doc_id"], "n_words": pa.array(np.diff(bounds)),
                         "n_removed": pa.array(np.diff(lost[bounds])),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return (homes.groupBy("block").cogroup(repeated.groupBy("block"))
            .applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages that repeat in the corpus are gone."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
