"""Exact duplicates: digest runs merged in rounds, up a tree, until one row per text remains.

Every document becomes a small entry (digest, length, id).  Entries start in ``RUNS`` runs.  Each
round merges ``FAN_IN`` neighbouring runs: entries meet by digest, the best entry survives and the
copies are counted.  A digest shared by a third of all rows therefore reaches the last round as at
most ``FAN_IN`` entries, and no task ever holds a group of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.llm.storage import SPACE, read_table, stored

RUNS = 64
FAN_IN = 8
#: SHA-256 of the normalised text, and an unrelated hash and the length that verify it.
KEY = ["_digest", "_check", "_length"]


def with_digest(docs: DataFrame) -> DataFrame:
    """Add the key of the white-space-free text and the length of the original one."""
    squeezed = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, "")
    return (docs.withColumn("_squeezed", squeezed)
            .withColumn("_digest", F.unhex(F.sha2("_squeezed", 256)))
            .withColumn("_check", F.xxhash64("_squeezed"))
            .withColumn("_length", F.length("_squeezed"))
            .withColumn("_chars", F.length(F.coalesce("text", F.lit(""))))
            .drop("_squeezed"))


def merge_runs(entries: DataFrame) -> DataFrame:
    """One row per text: its key, ``_best`` (entry that stays) and ``group_size``.

    ``entries`` has the key, ``_chars`` and ``doc_id``.  The longest original text wins, then the
    smallest id; a null id loses to any other.
    """
    best = F.struct((-F.col("_chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    level = entries.select(*KEY, F.pmod(F.xxhash64("doc_id", "_chars"), F.lit(RUNS)).alias("_run"),
                           best.alias("_best"), F.lit(1).cast("long").alias("group_size"))
    runs = RUNS
    while True:
        level = level.groupBy(*KEY, "_run").agg(F.min("_best").alias("_best"),
                                                F.sum("group_size").alias("group_size"))
        if runs == 1:
            return level.drop("_run")
        runs = -(-runs // FAN_IN)
        level = level.withColumn("_run", F.floor(F.col("_run") / FAN_IN))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: the row that stays in its group of equal texts.

    Texts are equal when they match after all white space is deleted.  A null text counts as empty,
    and empty texts are equal.  Of rows that repeat each other in id and length, one is kept.
    Other columns of ``docs`` are ignored.  An empty input gives an empty result.
    """
    entries = stored(with_digest(docs.select("doc_id", "text")).drop("text"), "text-digests")
    groups = merge_runs(entries)
    repeats = Window.partitionBy("doc_id", "_chars", *KEY).orderBy("doc_id")
    joined = (entries.withColumn("_copy", F.row_number().over(repeats)).join(groups, KEY))
    stays = (F.col("doc_id").eqNullSafe(F.col("_best.doc_id")) & (F.col("_chars") == -F.col("_best.less"))
             & (F.col("_copy") == 1))
    return joined.select("doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size", stays.alias("kept"),
                         F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    keyed = with_digest(docs)
    best = stored(merge_runs(keyed.select("doc_id", "_chars", *KEY)), "kept-texts").where("group_size > 1")
    single = keyed.join(best.select(*KEY, "_best"), KEY, "left")
    wins = F.col("_best").isNull() | (F.col("doc_id").eqNullSafe(F.col("_best.doc_id"))
                                      & (F.col("_chars") == -F.col("_best.less")))
    first = Window.partitionBy(*KEY).orderBy(*[F.col(f"`{c}`") for c, t in docs.dtypes if t != "map"])
    return (single.where(wins).withColumn("_copy", F.row_number().over(first)).where("_copy = 1")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
