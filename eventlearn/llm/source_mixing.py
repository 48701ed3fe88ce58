"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  A source takes the documents whose hash lies below a threshold,
which is found from histograms: words are summed by source and hash bucket, the bucket in which the
budget runs out is refined by the next bits of the hash, and so on.  No document is sorted, a larger
budget takes a superset of a smaller one, and reruns take the same documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.llm.storage import WORD, read_table, stored

#: Bits of the hash in each level of the histogram, and the number of levels.
BITS, LEVELS = 12, 4
WEIGHTS = (3, 1, 2)


def measured(docs: DataFrame) -> DataFrame:
    """Add ``_size`` (words; null text: 0), ``_hash`` and ``_source`` (a key without nulls)."""
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumn("_size", F.regexp_count(text, F.lit(WORD)).cast("long"))
            .withColumn("_hash", F.xxhash64("doc_id", text).bitwiseAND(F.lit((1 << BITS * LEVELS) - 1)))
            .withColumn("_source", F.when(F.col("source").isNull(), F.lit("1")).otherwise(
                F.concat(F.lit("0"), F.col("source")))))


def source_targets(sizes: DataFrame, share: float, most: int, weights: tuple) -> DataFrame:
    """Words each source gives: in proportion to its weight, ``most`` times its size at most.

    What sources can't give is shared among the rest by weight.  With the sources in order of
    size over weight, the first ones give all they have and the others share what is left.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("_source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "_source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.lit(share) * F.sum("_source_size").over(everything)
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    # the rate of the first source that isn't exhausted holds for all after it
    final = F.first(fits, ignorenulls=True).over(by_room)
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.lit(float(most)) * F.col("_source_size"))
            .withColumn("rate", rate)
            .withColumn("target", F.coalesce(F.least(final * F.col("weight"), F.col("cap")), F.col("cap")))
            .select("_source", "_source_size", "target"))


def source_thresholds(entries: DataFrame, share: float = 1.5, most: int = 2,
                      weights: tuple = WEIGHTS) -> DataFrame:
    """Per source: its size, its target, how often each document is taken (``_rounds``) and the hash
    below which a document is taken once more (``_below``).

    ``entries`` has ``_source``, ``_size`` and ``_hash``.
    """
    targets = stored(source_targets(entries.groupBy("_source").agg(F.sum("_size").alias("_source_size")),
                                    share, most, weights), "source-targets")
    rounds = F.floor(F.when(F.col("_source_size") > 0, F.col("target") / F.col("_source_size")).otherwise(0))
    found = targets.select("_source", rounds.alias("_rounds"), F.lit(0).cast("long").alias("_below"),
                           (F.col("target") - rounds * F.col("_source_size")).alias("left"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        open_rows = entries if level == 1 else entries.join(
            found.select("_source", "_below"), "_source").where(
            F.shiftright("_hash", shift + BITS) == F.shiftright("_below", shift + BITS))
        sums = (open_rows.groupBy("_source", F.shiftright("_hash", shift).alias("bucket"))
                .agg(F.sum("_size").alias("words")))
        running = Window.partitionBy("_source").orderBy("bucket")
        sums = (sums.withColumn("before", F.sum("words").over(running) - F.col("words"))
                .join(found, "_source"))
        last = level == LEVELS
        # whole buckets fit while the sum stays in the budget; single documents may pass it by less than half
        fits = F.col("before") + F.col("words") * (0.5 if last else 1.0) <= F.col("left")
        step = sums.groupBy("_source").agg(
            F.max(F.when(fits, F.col("bucket"))).alias("full"),
            F.min(F.when(~fits, F.struct("bucket", "before"))).alias("edge"))
        edge = F.coalesce(F.shiftleft(F.col("edge.bucket"), shift), F.shiftleft(F.col("full") + 1, shift))
        found = stored(found.join(step, "_source", "left").select(
            "_source", "_rounds", F.coalesce(edge, F.col("_below")).alias("_below"),
            (F.col("left") - F.coalesce("edge.before", F.lit(0))).alias("left")), f"thresholds-{level}")
    return stored(targets.join(found.drop("left"), "_source"), "source-thresholds")


def takes(entries: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the thresholds' columns and ``_times``, how often the mix takes the document."""
    return entries.join(thresholds, "_source").withColumn(
        "_times", F.col("_rounds") + (F.col("_hash") < F.col("_below")).cast("int"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    thresholds = source_thresholds(stored(measured(docs.select("doc_id", "text", "source"))
                                          .select("_source", "_size", "_hash"), "mix-entries"), **settings)
    return (takes(measured(docs), thresholds)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mix_plan(docs: DataFrame, **settings) -> DataFrame:
    """Per row of ``docs``: the words of it that the mix takes, whole repeats counted.

    A null text has size 0 and takes nothing; null sources form one source of their own.  Rows that
    repeat each other in id and text are taken or left together.
    """
    entries = stored(measured(docs.select("doc_id", "text", "source")).drop("text", "source"), "mix-entries")
    return takes(entries, source_thresholds(entries, **settings)).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), "target",
        (F.col("_size") * F.col("_times")).cast("long").alias("taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to 150% of their words; sources weigh 3, 1, 2, repeating."""
    return mix_plan(read_table(spark, data_dir, "documents"))
