"""Similarity join of n-gram sets with prefix trees.

A document's n-grams are hashed and put in one global order: by hash, but the ``FREQUENT`` most common
ones last.  Two sets as similar as asked share one of their first few n-grams, so those are the keys
under which sets meet.  Candidates are compared in prefix trees: a tree holds the sets in the global
order, a walk carries the overlap so far from a node to all sets below it, and leaves a branch as soon
as what remains can't reach the needed overlap.

Only components are asked for, so a group of thousands of near copies needs no pair of all its members:
every member is first compared with one pivot of each group it is in.  Where two sets meet under the first
n-gram they share, they have no more in common than what follows it in either; pairs for which that is too
little are left to the n-gram they share first, if any.  In groups that are still in pieces,
members are compared with the closest one of another piece, and at last with all of other pieces.  Parity
sketches, which bound the difference of two sets, tell what can be close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.components import components
from eventlearn.llm.storage import among, read_table, stored
from eventlearn.llm.words import hashed_words, mixed, runs, small_batches, utf8

#: N-grams that are put last in the global order, at most, and how often they are at least.
FREQUENT, FREQUENT_FROM = 50_000, 50
#: Sets in one tree, at most.
TREE_SETS = 400
SKETCH_BITS = 256
#: N-grams that a walk compares between two looks at the bound.
STEP = 64
#: About how many n-grams the sets of a block have, each counted with ``SET_COST`` more.
BLOCK, SET_COST = 10_000_000, 1_000


def ngram_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams; a shorter text is one n-gram, an empty one none."""
    words, bounds = hashed_words(texts, fold_case=True)
    grams, out = runs(words, size), []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            out.append(np.unique(grams[a: b - size + 1]))
        else:
            out.append(runs(words[a:b], b - a) + np.uint64(b - a) if b > a else words[:0])
    return out


def _keys(ngrams: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """The n-grams of which two similar sets share one: the first in the global order."""
    n = len(ngrams)
    count = n - -(-n * percent // 100) + 1
    if count < 2 and n * 100 // percent == n:  # only equal sets are similar
        return ngrams[:0]
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, ngrams), len(frequent) - 1)
        late = frequent[place] == ngrams
        ngrams = np.concatenate([ngrams[~late], ngrams[late]])
    return ngrams[:count]


def _sketch(ngrams: np.ndarray) -> bytes:
    """The parity of a set's n-grams in each of ``SKETCH_BITS`` classes, or twice, four times ... as many.

    There are at least as many classes as n-grams.  Halves of a sketch add up to the next smaller one.
    """
    bits = SKETCH_BITS
    while bits < len(ngrams):
        bits *= 2
    classes = (ngrams % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(classes, minlength=bits) & 1).astype(np.uint8)).tobytes()


def _frequent(docs: DataFrame, size: int, percent: int) -> np.ndarray:
    """The most common keys, sorted; ``FREQUENT`` at most, whatever the input's size."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        for batch in small_batches(batches):
            found = [_keys(s, percent, none) for s in ngram_sets(utf8(batch.column(0)), size)]
            found, n = np.unique(np.concatenate([none, *found]), return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    top = (docs.select("text").mapInArrow(keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
           .where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "key").limit(FREQUENT))
    return np.sort(np.array([r["key"] for r in top.select("key").collect()], np.int64).view(np.uint64))


def _described(rows: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per row: the size and a hash of its set, its keys and its sketch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = ngram_sets(utf8(batch.column("text")), size)
            total = np.array([mixed(s).sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64)
            lengths = np.array([len(s) for s in sets], np.int64)
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), pa.array(lengths),
                pa.array((total ^ lengths.view(np.uint64)).view(np.int64)),
                pa.array([_keys(s, percent, frequent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([_sketch(s) for s in sets], pa.binary())],
                ["row", "doc_id", "n", "digest", "keys", "sketch"])

    return rows.mapInArrow(describe, "row long, doc_id long, n long, digest long, keys array<long>, sketch binary")


def similar_in_tree(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """The places of the ``sets`` whose Jaccard similarity to ``probe`` is at least ``percent``.

    In lexicographic order, neighbours share the path from the root to their first difference: the
    overlap counted on that path is carried over, and so is the verdict if the walk ended on it.
    """
    found, last, counts, ended = [], probe[:0], [0], None
    for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()):
        own = sets[i]
        need = -(-percent * (len(probe) + len(own)) // (100 + percent))
        shared = min(len(last), len(own))
        differs = np.flatnonzero(last[:shared] != own[:shared])
        shared = int(differs[0]) if len(differs) else shared
        if ended and ended[0] <= shared and ended[1] + len(own) - ended[0] < need:
            continue  # the branch that was left holds this set too
        keep = shared // STEP
        counts, ended = counts[: keep + 1], None
        for at in range(keep * STEP, len(own), STEP):
            part = own[at: at + STEP]
            place = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
            counts.append(counts[-1] + int((probe[place] == part).sum()))
            if counts[-1] + len(own) - at - len(part) < need:
                ended = (at + len(part), counts[-1])
                break
        last = own[: ended[0]] if ended else own
        if not ended and counts[-1] >= need:
            found.append(i)
    return found


def _links(rows: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``: values of ``row``) whose sets are similar.

    Each ``a`` is compared with trees of its partners; many partners are dealt to several trees.
    """
    pairs = pairs.join(pairs.groupBy("a").agg(F.count(F.lit(1)).alias("partners")), "a")
    pairs = pairs.withColumn("tree", F.pmod(F.xxhash64("b"), F.floor(F.col("partners") / TREE_SETS) + 1))
    wanted = (pairs.select("a", "tree", F.col("b").alias("row"))
              .union(pairs.select("a", "tree", F.col("a").alias("row")).distinct()))
    wanted = stored(wanted, "ngram-partners")

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        ids = group["row"].to_numpy()
        sets = ngram_sets(utf8(group["text"]), size)
        probe = int(np.flatnonzero(ids == key[0].as_py())[0])
        others = [i for i in range(len(ids)) if i != probe]
        found = similar_in_tree(sets[probe], [sets[i] for i in others], percent)
        b = ids[[others[i] for i in found]] if found else ids[:0]
        return pa.table({"a": pa.array(np.full(len(b), ids[probe])), "b": pa.array(b)})

    return (among(rows.select("row", "text"), wanted).join(wanted, "row").groupBy("a", "tree")
            .applyInArrow(compare, "a long, b long"))


def _folded(sketch: bytes, size: int) -> np.ndarray:
    bits = np.frombuffer(sketch, np.uint8)
    while len(bits) > size:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sketches allow the similarity."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for x, y, n in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "total"))):
                size = min(len(x), len(y))
                apart = int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum(dtype=np.int64))
                close.append((100 + percent) * apart <= (100 - percent) * n)
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    side = lambda name, bits, n: classes.select(F.col("row").alias(name), F.col("sketch").alias(bits), F.col("n").alias(n))
    return (pairs.join(side("a", "x", "n1"), "a").join(side("b", "y", "n2"), "b")
            .select("a", "b", "x", "y", (F.col("n1") + F.col("n2")).alias("total")).mapInArrow(keep, "a long, b long"))


def _cost() -> Column:
    return F.sum(F.col("n") + SET_COST)


def _crowded(members: DataFrame, pieces: DataFrame) -> DataFrame:
    """Keys whose members are more than a block: their largest component, the blocks of the others, and all blocks."""
    crowded = F.broadcast(pieces.where(F.col("cost") > BLOCK).select("key"))
    return (members.join(crowded, "key").groupBy("key", "root").agg(_cost().alias("cost")).groupBy("key")
            .agg(F.max(F.struct("cost", "root")).alias("x"), F.sum("cost").alias("cost"))
            .select("key", F.col("x.root").alias("top"), F.ceil((F.col("cost") - F.col("x.cost")) / BLOCK).alias("rest"),
                    F.ceil(F.col("x.cost") / BLOCK).alias("own"))
            .select("key", "top", "rest", (F.col("rest") + F.col("own")).alias("blocks")))


def _in_cells(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """``members`` with the ``cell`` they are compared in, and their ``side`` of it.

    A key's members are one cell, unless the key is ``crowded``: then they are dealt to blocks, and each two
    blocks are a cell whose sides are compared, so no task holds all members.  The largest component's blocks
    meet only those of the others.
    """
    placed = (members.join(F.broadcast(crowded), "key", "left")
              .withColumn("in_top", F.coalesce(F.col("root") == F.col("top"), F.lit(False)))
              .withColumns({"rest": F.coalesce("rest", F.lit(1)), "blocks": F.coalesce("blocks", F.lit(1))}))
    dealt = F.xxhash64("row", F.lit("block"))
    block = F.when(F.col("in_top"), F.col("rest") + F.pmod(dealt, F.col("blocks") - F.col("rest"))).otherwise(
        F.pmod(dealt, F.col("rest")))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("in_top"), F.col("rest")).otherwise(F.col("blocks")) - 1))
    return (placed.withColumn("block", block).withColumn("met", met)
            .withColumn("cell", F.xxhash64("key", F.least("block", "met"), F.greatest("block", "met")))
            .withColumn("side", F.signum(F.col("block") - F.col("met")).cast("int"))
            .select("cell", "side", "key", "row", "root", "n", "reach", "sketch"))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``cell`` in tables that hold each cell as a whole."""
    held = []
    for batch in small_batches(batches):
        table = pa.Table.from_batches([*held, batch])
        cell = table["cell"].to_numpy()
        end = int(np.argmax(cell == cell[-1]))  # the last cell may go on
        if end:
            yield table.slice(0, end)
        held = table.slice(end).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _near_in_pieces(members: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs from different components that share a cell and whose sketches allow the similarity, with their key.

    With ``nearest``, each member is paired with the closest of these in its cell only.
    """
    def pairs(group: pa.Table) -> pa.Table:
        cell, side, key, row, root, n, reach = (
            group[c].to_numpy() for c in ("cell", "side", "key", "row", "root", "n", "reach"))
        sketches, none = group["sketch"].to_pylist(), np.zeros(0, np.int64)
        width = np.array([len(x) for x in sketches], np.int64)
        a, b, shared = [none], [none], [none]
        for size in np.unique(width):
            # sets with sketches of this size meet each other and those of the next size, folded
            place = np.flatnonzero((width == size) | (width == 2 * size))
            place = place[np.lexsort((width[place], cell[place]))]
            flat = np.zeros((len(place), size), np.uint8)
            for i, j in enumerate(place):
                flat[i] = _folded(sketches[j], size)
            edges = np.flatnonzero(np.diff(cell[place], prepend=~cell[place[:1]], append=~cell[place[-1:]]))
            for start, end in zip(edges[:-1], edges[1:]):
                own = place[start:end]
                m, c, s, most = n[own], root[own], side[own], reach[own]
                for i in range(int((width[own] == size).sum())):
                    y = i + 1 + np.flatnonzero((c[i + 1:] != c[i]) & ((s[i + 1:] != s[i]) | (s[i] == 0))
                                               & ((100 + percent) * np.minimum(most[i + 1:], most[i])
                                                  >= percent * (m[i + 1:] + m[i])))
                    if len(y):
                        apart = np.bitwise_count(flat[start + y] ^ flat[start + i]).sum(axis=1, dtype=np.int64)
                        close = (100 + percent) * apart <= (100 - percent) * (m[y] + m[i])
                        y = own[y[close]]
                        if nearest and len(y):
                            y = y[[np.argmin(apart[close])]]
                        a.append(np.minimum(row[own[i]], row[y]))
                        b.append(np.maximum(row[own[i]], row[y]))
                        shared.append(key[y])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "key": np.concatenate(shared)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_cells(batches):
            yield from pairs(group).to_batches()

    return (members.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a long, b long, key long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``n_shingles`` (size of its n-gram set) and ``component_id``.

    Two documents are linked when their sets' Jaccard similarity is at least ``percent`` / 100; the
    component's id is the smallest ``doc_id`` reachable by links.  White space separates words, A-Z is
    lower-cased.  A text shorter than ``size`` words is one n-gram.  Null and empty texts link with
    nothing.  Equal sets are linked, so repeated rows share a component.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    each = stored(_described(rows, size, percent, _frequent(docs, size, percent)), "ngram-sets")
    # equal sets are one class, named by one of its rows
    classes = (each.where("n > 0").groupBy("digest")
               .agg(F.min(F.struct("row", "n", "sketch", "keys")).alias("x")).select("digest", "x.*"))
    classes = stored(classes, "ngram-classes")
    # reach: how many n-grams a set has from the key on, in the global order
    posted = (classes.select("row", "n", F.posexplode("keys").alias("place", "key"))
              .select("row", "n", "key", (F.col("n") - F.col("place")).alias("reach")))
    lists = (posted.groupBy("key")
             .agg(F.min(F.struct("row", "n", "reach")).alias("first"), F.count(F.lit(1)).alias("size"))
             .where("size > 1").select("key", "size", F.col("first.row").alias("pivot"), F.col("first.n").alias("m"),
                                       F.col("first.reach").alias("pivot_reach")))
    members = stored(posted.join(lists, "key"), "ngram-members")

    fits = F.lit(100 + percent) * F.least("reach", "pivot_reach") >= F.lit(percent) * (F.col("n") + F.col("m"))
    near = (members.where("row != pivot").where(fits)
            .select(F.col("pivot").alias("a"), F.col("row").alias("b")).distinct())
    tested = stored(_possible(near, classes, percent), "ngram-pairs")
    links = stored(_links(rows, tested, size, percent), "ngram-links")
    roots = components(links)

    # a group of two is done: one of them was the pivot
    undone = members.where("size > 2").select("key", "row", "n", "reach")
    for nearest in (True, True, False):
        placed = (undone.join(roots.withColumnRenamed("node", "row"), "row", "left")
                  .withColumn("root", F.coalesce("root", "row")))
        pieces = (placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), _cost().alias("cost"))
                  .where("low != high"))
        left = placed.join(pieces.select("key"), "key").join(classes.select("row", "sketch"), "row")
        close = _near_in_pieces(_in_cells(left, _crowded(placed, pieces)), percent, nearest)
        if nearest:
            close = stored(close, "ngram-close")
            # pieces only grow together: a group without a possible pair will have none later
            undone = undone.join(close.select("key").distinct(), "key", "left_semi")
            if close.isEmpty():
                break
        more = stored(close.select("a", "b").distinct().join(tested, ["a", "b"], "left_anti"), "ngram-pairs")
        tested = tested.union(more)
        links = links.union(stored(_links(rows, more, size, percent), "ngram-links"))
        roots = components(links)

    named = (each.join(classes.select("digest", F.col("row").alias("node")), "digest", "left")
             .join(roots, "node", "left")
             .withColumn("group", F.when(F.col("n") > 0, F.coalesce("root", "node")).otherwise(F.col("row"))))
    named = stored(named.select("row", "doc_id", "n", "group"), "ngram-groups")
    names = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "group").select("row", "group", "doc_id", F.col("n").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns: the one with the smallest id.

    Rows without words are in no component and stay.
    """
    groups = near_duplicates(docs, size, percent)
    first = (groups.where("n_shingles > 0").groupBy("component_id", "group")
             .agg(F.min(F.struct("doc_id", "row")).alias("x")).select("x.row"))
    stay = first.union(groups.where("n_shingles = 0").select("row")).distinct()
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return keyed.join(stay.withColumnRenamed("row", "_row"), "_row", "left_semi").drop("_row")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=90).drop("row", "group")
