"""Near duplicates found by bottom-k sketches of one hash function.

A sketch holds the ``KEPT`` smallest hashes of a document's n-grams.  Similar documents share most of
them, so inverted lists of retained values bring them together.  A list is named by two values that follow
each other: similar sketches have such a pair in common, while documents that merely share a phrase seldom
do, however large the corpus is.

Only components are asked for, so a list doesn't become pairs of all its members.  Each is compared with
the list's most typical member: the union of both sketches estimates their similarity, and whole texts
confirm it.  Members that no such pair has joined are compared with the rest of their list, in cells of
bounded size: first by sketches, then exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.components import components
from eventlearn.llm.ngram_join import ngram_sets
from eventlearn.llm.storage import among, read_table, stored
from eventlearn.llm.words import mixed, small_batches, utf8

#: Values in a sketch.
KEPT = 64
#: The chance that two similar sets share fewer sketch values than ``surely_shared`` is below this.
MISS = 1e-9
#: Classes of values whose holders are counted together; the table of counts has this size for any input.
CLASSES = 1 << 20
#: Partners of one document that are read after each other in one go.
PARTNERS = 1_000
#: About how many n-grams a side of a cell has, each set counted with ``SET_COST`` more.
SIDE, SET_COST = 4_000_000, 1_000


@cache
def surely_shared(percent: int) -> int:
    """How many of ``KEPT`` values two sets of similarity ``percent`` / 100 share but for a chance of ``MISS``."""
    p, below, c = percent / 100, 0.0, 0
    while (below := below + comb(KEPT, c) * p**c * (1 - p) ** (KEPT - c)) < MISS:
        c += 1
    return max(c, 1)


@cache
def _leading(percent: int) -> int:
    """Among how many leading values of the union of two similar sets both hold two neighbours, but for a chance of ``MISS``."""
    p, before, none, count = percent / 100, 1.0, 1.0, 1
    while none >= MISS:
        before, none, count = none, (1 - p) * (none + p * before), count + 1
    return count


def key_values(sketch: np.ndarray, n: int, percent: int) -> np.ndarray:
    """The keys under which a set of ``n`` n-grams is listed: one for each two neighbours of its leading values.

    Two values that follow each other in the union of two sets, and are in both, follow each other in each.
    A set that only equal ones resemble has no keys.
    """
    apart = n * (100 - percent) // percent  # n-grams that only one of two similar sets has, at most
    if not apart:
        return sketch[:0]
    first = sketch[: min(2 * apart + 2, _leading(percent))]
    return mixed(first[:-1] * np.uint64(3) + first[1:])


def may_be_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether the sketch of the union of two sets, made from theirs, allows the similarity."""
    union = np.union1d(x, y)[:KEPT]
    both = int((np.isin(union, x, assume_unique=True) & np.isin(union, y, assume_unique=True)).sum())
    return both >= (surely_shared(percent) if len(union) == KEPT else -(-percent * len(union) // 100))


def _described(rows: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = ngram_sets(utf8(batch.column("text")), size)
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s[:KEPT].tobytes() for s in sets], pa.binary())], ["row", "doc_id", "n", "digest", "sketch"])

    return rows.mapInArrow(describe, "row long, doc_id long, n long, digest binary, sketch binary")


def _holders(classes: DataFrame) -> np.ndarray:
    """How many sketches hold a value of each of the ``CLASSES``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            total += np.bincount((values % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["class", "n"])

    table = (classes.select("sketch").coalesce(max(classes.sparkSession.sparkContext.defaultParallelism, 1))
             .mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow())
    holders = np.zeros(CLASSES, np.int64)
    holders[table["class"].to_numpy()] = table["n"].to_numpy()
    return np.minimum(holders, 2**32 - 1).astype(np.uint32)


def _listed(classes: DataFrame, percent: int, holders: np.ndarray) -> DataFrame:
    """Per set its keys, and how common its values are on average: members typical of a group score high."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [np.frombuffer(s, np.uint64) for s in batch.column("sketch").to_pylist()]
            sizes = batch.column("n").to_pylist()
            yield pa.record_batch([
                batch.column("row"), batch.column("n"),
                pa.array([float(holders[s % np.uint64(CLASSES)].mean()) for s in sketches], pa.float64()),
                pa.array([key_values(s, n, percent).view(np.int64) for s, n in zip(sketches, sizes)],
                         pa.list_(pa.int64()))], ["row", "n", "typical", "keys"])

    return classes.select("row", "n", "sketch").mapInArrow(keys, "row long, n long, typical double, keys array<long>")


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose sketches allow the similarity."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [may_be_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                     for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    needed = among(classes.select("row", "sketch"), pairs.select(F.explode(F.array("a", "b")).alias("row")))
    side = lambda name, sketch: needed.select(F.col("row").alias(name), F.col("sketch").alias(sketch))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInArrow(keep, "a long, b long")


def _confirmed(rows: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` whose whole n-gram sets are similar.

    Partners of ``a`` pass by one after the other, behind its own text, so only two texts are held at a time.
    """
    partners = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("partners"))
    dealt = pairs.join(partners, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("partners") / PARTNERS)).alias("part"))
    wanted = stored(dealt.select("a", "part", F.col("b").alias("row"), F.lit(1).alias("turn"))
                    .union(dealt.select("a", "part", F.col("a").alias("row"), F.lit(0).alias("turn")).distinct()), "sketch-partners")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in small_batches(batches):
            a, b = [], []
            for i, row, turn, s in zip(*(batch.column(c).to_pylist() for c in ("a", "row", "turn")),
                                       ngram_sets(utf8(batch.column("text")), size)):
                if turn == 0:
                    own = s
                    continue
                both = len(np.intersect1d(own, s, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(s) - both):
                    a.append(i)
                    b.append(row)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (wanted.join(among(rows.select("row", "text"), wanted), "row").repartition("a", "part")
            .sortWithinPartitions("a", "part", "turn").mapInArrow(compare, "a long, b long"))


def _cells(members: DataFrame) -> DataFrame:
    """Members of lists that may hold more links, dealt to the ``cell`` they are compared in.

    Members of one component need no comparison, nor do those that meet in another list already: each
    member names its longest list, and two with the same one meet there.  So in every list a largest
    ``group`` needs no comparison within itself; all others (``turn`` 0) meet everyone (``turn`` 1).
    """
    longest = members.groupBy("row").agg(F.max(F.struct("size", "key")).alias("x")).select("row", F.col("x.key").alias("home"))
    grouped = members.join(longest, "row").withColumn(
        "group", F.struct(F.col("home") != F.col("key"), F.when(F.col("home") == F.col("key"), F.col("root")).otherwise(F.col("home"))))
    cost = F.sum(F.col("n") + SET_COST)
    lists = (grouped.groupBy("key", "group").agg(cost.alias("cost"), F.min("root").alias("low"), F.max("root").alias("high"))
             .groupBy("key").agg(F.max(F.struct("cost", "group")).alias("top"), F.sum("cost").alias("cost"),
                                 F.min("low").alias("low"), F.max("high").alias("high"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1 and low != high")
             .select("key", F.col("top.group").alias("top"), F.ceil(F.col("cost") / SIDE).alias("wide"),
                     F.ceil((F.col("cost") - F.col("top.cost")) / SIDE).alias("high")))
    met = grouped.join(lists, "key")
    at = lambda parts: F.pmod(F.xxhash64("row", F.lit("cell")), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    columns = ["key", "row", "root", "home"]
    loose = met.where(F.col("group") != F.col("top")).select(*columns, F.lit(0).alias("turn"), at("high").alias("i"), every("wide").alias("j"))
    rest = met.select(*columns, F.lit(1).alias("turn"), at("wide").alias("j"), every("high").alias("i"))
    return loose.unionByName(rest)


def _overlaps(sets: list[np.ndarray], asked: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the ``asked`` sets its place and how many members it shares with every set."""
    sizes = np.array([len(s) for s in sets])
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    for i in np.flatnonzero(asked):
        held = np.zeros(len(values), bool)
        held[code[starts[i]: starts[i] + sizes[i]]] = True
        yield int(i), np.add.reduceat(held[code], starts, dtype=np.int64)


def links_in_cell(sets: list[np.ndarray], loose: np.ndarray, root: np.ndarray, apart: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of ``loose`` sets to others that join the components ``root``, one for each two that meet.

    ``apart`` is equal for sets that needn't be compared, unless it is negative.
    """
    root, links = root.copy(), []
    sizes = np.array([len(s) for s in sets])
    for i, both in _overlaps(sets, loose):
        near = (100 * both >= percent * (sizes + sizes[i] - both)) & ((apart != apart[i]) | (apart < 0))
        while len(found := np.flatnonzero(near & (root != root[i]))):
            links.append((i, int(found[0])))
            root[root == root[found[0]]] = root[i]
    return links


def _meeting_elsewhere(group: pa.Table) -> np.ndarray:
    """Equal for members of a cell that are compared in another list, negative for those that have no other."""
    key, home = (group[c].to_numpy() for c in ("key", "home"))
    return np.where(home == key, -1, np.unique(home, return_inverse=True)[1])


def _with_partner(cells: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The members of ``cells`` whose sketch allows a link to another component there; only their texts are needed."""
    def pick(group: pa.Table) -> pa.Table:
        sketches = [np.frombuffer(s, np.uint64) for s in group["sketch"].to_pylist()]
        sizes, root, apart = np.array([len(s) for s in sketches]), group["root"].to_numpy(), _meeting_elsewhere(group)
        picked = np.zeros(len(sketches), bool)
        for i, both in _overlaps(sketches, group["turn"].to_numpy() == 0):
            union = sizes + sizes[i] - both
            near = np.where(union < KEPT, 100 * both >= percent * union, both >= surely_shared(percent))
            near &= (root != root[i]) & ((apart != apart[i]) | (apart < 0))
            picked |= near
            picked[i] |= near.any()
        return group.drop_columns("sketch").filter(pa.array(picked))

    members = cells.select("key", "i", "j", "row", "root", "home", "turn")
    return (members.join(among(classes.select("row", "sketch"), members), "row").select(*members.columns, "sketch")
            .groupBy("key", "i", "j").applyInArrow(pick, members.schema))


def _links_in_cells(rows: DataFrame, cells: DataFrame, size: int, percent: int) -> DataFrame:
    def compare(group: pa.Table) -> pa.Table:
        row = group["row"].to_numpy()
        links = links_in_cell(ngram_sets(utf8(group["text"]), size), group["turn"].to_numpy() == 0,
                              group["root"].to_numpy(), _meeting_elsewhere(group), percent)
        return pa.table({"a": pa.array([row[i] for i, _ in links], pa.int64()),
                         "b": pa.array([row[j] for _, j in links], pa.int64())})

    return (cells.join(among(rows.select("row", "text"), cells), "row").groupBy("key", "i", "j").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its n-gram set), ``component_id`` and ``kept``.

    Two documents are linked when the Jaccard similarity of their sets is at least ``percent`` / 100; the
    component's id is the smallest ``doc_id`` reachable by links, and that document is kept.  White space
    separates words, A-Z is lower-cased.  A text shorter than ``size`` words is one n-gram.  Null and empty
    texts link with nothing.  Equal sets are linked, so repeated rows share a component; all rows that
    repeat the smallest id are kept.  Other columns are ignored, and no rows give no rows.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    each = stored(_described(rows, size), "sketches")
    # equal sets are one class, named by one of its rows
    classes = stored(each.where("n > 0").groupBy("digest").agg(F.min(F.struct("row", "n", "sketch")).alias("x"))
                     .select("digest", "x.*"), "sketch-classes")
    listed = stored(_listed(classes, percent, _holders(classes)), "sketch-keys")
    posted = listed.select("row", "n", "typical", F.explode("keys").alias("key"))
    lists = (posted.groupBy("key").agg(F.max(F.struct("typical", "row", "n")).alias("x"), F.count(F.lit(1)).alias("size"))
             .where("size > 1").select("key", "size", F.col("x.row").alias("pivot"), F.col("x.n").alias("m")))
    lists = stored(lists, "sketch-pivots")
    members = stored(posted.drop("typical").join(lists, "key"), "sketch-lists")

    fits = F.lit(100) * F.least("n", "m") >= F.lit(percent) * F.greatest("n", "m")
    pairs = (members.where(fits & (F.col("row") != F.col("pivot")))
             .select(F.col("pivot").alias("a"), F.col("row").alias("b")).distinct())
    pairs = stored(_estimated(stored(pairs, "sketch-pairs"), classes, percent), "sketch-pairs")
    links = stored(_confirmed(rows, pairs, size, percent), "sketch-links")
    roots = components(links).withColumnRenamed("node", "row")

    # in a list of two, one was the pivot
    placed = (members.where("size > 2").select("key", "row", "n", "size").join(roots, "row", "left")
              .withColumn("root", F.coalesce("root", "row")))
    cells = stored(_cells(stored(placed, "sketch-members")), "sketch-cells")
    cells = stored(_with_partner(cells, classes, percent), "sketch-cells")
    more = stored(_links_in_cells(rows, cells, size, percent), "sketch-links")
    roots = components(links.union(more))

    named = (each.join(classes.select("digest", F.col("row").alias("node")), "digest", "left").join(roots, "node", "left")
             .withColumn("group", F.when(F.col("n") > 0, F.coalesce("root", "node")).otherwise(F.col("row"))))
    named = stored(named.select("doc_id", "n", "group"), "sketch-groups")
    names = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "group").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def sketch_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 hundredths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)
