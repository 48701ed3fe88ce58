"""Ranked search by terms: bundles of partial scores pass through the owners of the terms.

Every term has an owner; rare terms belong to the first, the most common ones to the last.  Documents lie on
shelves of fixed size.  An item's bundle for a shelf visits one owner after the other.  Each adds what its
terms contribute to the shelf's documents, so a bundle holds only documents with a term seen so far.  The ten
best partial scores bound the final ones from below: documents that can't reach them any more leave the bundle.

All scores are whole numbers, so neither the order of owners nor the cut into shelves changes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.llm.storage import read_table, stored
from eventlearn.llm.words import hashed_words, small_batches, utf8
from eventlearn.operators.ordering import row_numbers

BEST = 10
#: Owners after the first, by the share of documents that hold their terms, at least.
COMMON_FROM = (1 / 64, 1 / 8)
#: Documents of a shelf, and items whose bundles are worked on together.
SHELF, RACK = 4096, 256
#: Bits of the filter that tells terms of items from others; its size doesn't depend on the input.
FILTER_BITS = 1 << 22
#: No document gets more than this for a term of weight 1.
FULL = 1_000_000

# terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def hashed_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term in order, and where each text's terms begin (with the end)."""
    return hashed_words([t.translate(_TERM_BYTES) for t in texts])


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def _counted(texts: DataFrame, name: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Per row: ``name``, the number ``n`` of its terms, its distinct ``terms`` (those in the filter ``wanted``) and ``times``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            terms, bounds = hashed_terms(utf8(batch.column("text")))
            n = np.diff(bounds)
            owner = np.repeat(np.arange(len(n)), n)
            if wanted is not None:
                found = wanted[terms % np.uint64(FILTER_BITS)]
                terms, owner = terms[found], owner[found]
            order = np.lexsort((terms, owner))
            terms, owner = terms[order], owner[order]
            first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1]))[: len(terms)])
            times = np.diff(np.append(first, len(terms)))
            ends = np.searchsorted(owner[first], np.arange(len(n)), "right")
            yield pa.record_batch([batch.column(name), pa.array(n), _lists(terms[first].view(np.int64), ends), _lists(times, ends)],
                                  [name, "n", "terms", "times"])

    return texts.select(name, "text").mapInArrow(count, f"{name} long, n long, terms array<long>, times array<long>")


def _filter(queries: DataFrame) -> np.ndarray:
    places = queries.select(F.pmod("term", F.lit(FILTER_BITS)).alias("place")).distinct().toArrow()["place"].to_numpy()
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[places] = True
    return wanted


def _postings(placed: DataFrame, owner: int, common: tuple[np.ndarray, np.ndarray], n_docs: int, n_terms: int) -> DataFrame:
    """Per document the terms of ``owner`` and what they give it for each unit of weight."""
    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
            lengths = batch.column("terms").value_lengths().to_numpy()
            doc = np.repeat(np.arange(len(lengths)), lengths)
            level = 25 + 75 * batch.column("n").to_numpy() * n_docs // n_terms
            own = np.zeros(len(terms), np.int64)
            if len(common[0]):
                at = np.minimum(np.searchsorted(common[0], terms), len(common[0]) - 1)
                own = np.where(common[0][at] == terms, common[1][at], 0)
            mine = own == owner
            terms, times, doc = terms[mine], times[mine], doc[mine]
            share = 1_000_000_000 * times // (1000 * times + 8 * level[doc])
            ends = np.searchsorted(doc, np.arange(len(lengths)), "right")
            yield pa.record_batch([batch.column("place"), _lists(terms, ends), _lists(share, ends)], ["place", "terms", "shares"])

    priced = placed.select("place", "n", "terms", "times").mapInArrow(price, "place long, terms array<long>, shares array<long>")
    return priced.where(F.size("terms") > 0).withColumn("shelf", F.floor(F.col("place") / SHELF))


def add_contributions(bundles: pa.Table, postings: pa.Table, size: int, last: bool) -> pa.Table:
    """The ``bundles`` of a shelf of ``size`` after its ``postings`` of one owner; the ``last`` one leaves the best documents."""
    lengths = pc.list_value_length(postings["terms"]).to_numpy()
    terms, shares = (pc.list_flatten(postings[c]).to_numpy() for c in ("terms", "shares"))
    order = np.argsort(terms, kind="stable")
    terms, shares, place = terms[order], shares[order], np.repeat(postings["place"].to_numpy() % size, lengths)[order]
    docs, scores, floors = [], [], []
    for b in bundles.to_pylist():
        total = np.zeros(max(size, BEST), np.int64)
        total[b["docs"]] = b["scores"]
        own = np.array(b["own"] or [], np.int64)
        for weight, start, end in zip(b["weights"] or [], np.searchsorted(terms, own), np.searchsorted(terms, own, "right")):
            total[place[start:end]] += weight * shares[start:end]  # a document has a term once here
        floor = max(b["floor"], int(np.partition(total, -BEST)[-BEST]))
        kept = np.flatnonzero((total > 0) & (total + b["later"] >= floor))
        if last:
            kept = kept[np.argsort(-total[kept], kind="stable")[:BEST]]
        docs.append(kept.astype(np.int32))
        scores.append(total[kept])
        floors.append(floor)
    return pa.table({"shelf": bundles["shelf"], "rack": bundles["rack"], "item": bundles["item"],
                     "docs": pa.array(docs, pa.list_(pa.int32())), "scores": pa.array(scores, pa.list_(pa.int64())),
                     "floor": pa.array(floors, pa.int64())})


def _adding(size: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda bundles, postings: add_contributions(bundles, postings, size, last)


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each ``item_id`` of ``items`` the ``BEST`` highest-scoring ``docs``: ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII in the whole ``text``, A-Z lower-cased.  A
    term weighs more the fewer documents hold it; its occurrences in a document count with a decreasing share,
    less in long documents.  Equal scores go by ascending ``doc_id``; documents without a common term get no rank.

    A null text has no terms.  Rows that repeat an ``item_id`` are one item with the terms of all; null is an
    item of its own.  Rows of ``docs`` that repeat a ``doc_id`` are documents of their own; a null id comes
    first.  Other columns are ignored.  Without items or documents there are no rows.
    """
    spark = docs.sparkSession
    named = row_numbers(items.select("item_id").distinct(), ["item_id"], out="item")
    asked = _counted(items.select("item_id", "text"), "item_id").select("item_id", F.explode(F.arrays_zip("terms", "times")).alias("x"))
    asked = asked.groupBy("item_id", F.col("x.terms").alias("term")).agg(F.sum("x.times").alias("times"))
    queries = stored(asked.withColumnRenamed("item_id", "id").join(named, F.col("id").eqNullSafe(F.col("item_id")))
                     .select("item_id", "item", "term", "times"), "search-queries")
    counted = stored(_counted(docs.select("doc_id", "text"), "doc_id", _filter(queries)), "search-terms")
    placed = row_numbers(counted, ["doc_id", "n"], out="place")
    n_docs, n_terms, n_rows = counted.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.count(F.lit(1))).first()

    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2).cast("double") / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") >= share * n_docs).cast("int") for share in COMMON_FROM)
    weighed = stored(queries.join(held, "term").select("item", "term", owner.alias("owner"), (weight * F.col("times")).alias("weight")),
                     "search-weights")
    # a document has few terms on average, so few can be in one of 64
    common = weighed.where("owner > 0").select("term", "owner").distinct().orderBy("term").toArrow()
    common = (common["term"].to_numpy(), common["owner"].to_numpy())

    shelves = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((n_rows - 1) // SHELF if n_rows else 0).cast("long")))
    bundles = queries.select("item").distinct().select(
        shelves.alias("shelf"), F.floor(F.col("item") / RACK).alias("rack"), "item",
        F.array().cast("array<int>").alias("docs"), F.array().cast("array<long>").alias("scores"), F.lit(0).cast("long").alias("floor"))
    racks = queries.select(F.floor(F.col("item") / RACK).alias("rack")).distinct().agg(F.sort_array(F.collect_set("rack"))).first()[0]
    zero = F.lit(0).cast("long")
    for step in range(len(COMMON_FROM) + 1):
        last = step == len(COMMON_FROM)
        asks = weighed.groupBy("item").agg(
            F.collect_list(F.when(F.col("owner") == step, F.col("term"))).alias("own"),
            F.collect_list(F.when(F.col("owner") == step, F.col("weight"))).alias("weights"),
            F.coalesce(F.sum(F.when(F.col("owner") > step, F.col("weight") * FULL)), zero).alias("later"))
        floors = bundles.groupBy("item").agg(F.max("floor").alias("floor"))
        sent = bundles.drop("floor").join(asks, "item").join(floors, "item")
        postings = (_postings(placed, step, common, n_docs, n_terms or 1)
                    .withColumn("rack", F.explode(F.array(*[F.lit(r).cast("long") for r in racks]).cast("array<long>"))))
        bundles = stored(sent.groupBy("shelf", "rack").cogroup(postings.groupBy("shelf", "rack")).applyInArrow(
            _adding(SHELF, last), "shelf long, rack long, item long, docs array<int>, scores array<long>, floor long"), "search-bundles")

    found = (bundles.select("item", "shelf", F.explode(F.arrays_zip("docs", "scores")).alias("x"))
             .select("item", (F.col("shelf") * SHELF + F.col("x.docs")).alias("place"), F.col("x.scores").alias("score")))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "place")
    ranked = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST), "search-best")
    return (placed.select("place", "doc_id").join(ranked, "place").join(queries.select("item", "item_id").distinct(), "item")
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
