"""The prefix trie of conversations, with totals of every subtree.

A node stands for a sequence of first turns; the conversations that begin with it are its members.  It is
named by a 128-bit hash of the sequence: the exclusive or of its turns' hashes, each taken with its place.

Totals go up in bands of ``HEIGHT`` levels.  A node adds its values only to its ancestors down from the top
of its band, so it never has more than ``HEIGHT`` of them.  What a whole band holds below its top nodes is
added up first, in the trie of the top nodes alone, which is ``HEIGHT`` times less deep and is treated the
same way.  So the number of passes grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.llm.storage import stored
from eventlearn.operators.ordering import row_numbers

#: Levels of a band.
HEIGHT = 8
#: Turns of one conversation that a task orders at once.
SPAN = 4096
#: Ids that are equal but for so many low bits are written as one piece of a list of ids.
PIECE_BITS = 8

NODE = ["depth", "x", "y"]


def _running(rows: DataFrame, longest: int) -> DataFrame:
    """``x`` and ``y`` combined over all rows of ``conv_id`` up to and with ``depth``, in stretches of ``SPAN``."""
    rows = rows.withColumn("stretch", F.floor(F.col("depth") / SPAN))
    before = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    if longest >= SPAN:
        whole = rows.groupBy("conv_id", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
        earlier = (_running(whole.withColumnRenamed("stretch", "depth"), longest // SPAN)
                   .select("conv_id", (F.col("depth") + 1).alias("stretch"), F.col("x").alias("u"), F.col("y").alias("v")))
        rows = rows.join(earlier, ["conv_id", "stretch"], "left")
    else:
        rows = rows.withColumns({"u": F.lit(None).cast("long"), "v": F.lit(None).cast("long")})
    combine = lambda own, carried: F.bit_xor(own).over(before).bitwiseXOR(F.coalesce(carried, F.lit(0)))
    return rows.withColumns({"x": combine("x", "u"), "y": combine("y", "v")}).drop("stretch", "u", "v")


def _with_ancestors(steps: DataFrame) -> DataFrame:
    """Add ``above``: the hashes of a step's ancestors in its band, from the band's top down to the parent.

    The lowest level of a band is the top of the next one, so it is dealt to both.
    """
    band = F.floor((F.col("depth") - 1) / HEIGHT)
    as_top = (F.col("depth") % HEIGHT == 0)
    dealt = steps.withColumn("band", F.explode(F.when(as_top, F.array(band, band + 1)).otherwise(F.array(band))))
    earlier = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("above", F.collect_list(F.struct("x", "y")).over(earlier))
            .where(F.col("band") == band).drop("band"))


def _subtree_sums(values: DataFrame, steps: DataFrame, deepest: int) -> DataFrame:
    """``x``, ``y`` and the sums of ``leaves`` and ``saved`` over the subtree of every node, and its ``children``.

    ``values`` has each node once, with ``above``; ``steps`` has the nodes that each conversation passes.
    """
    top = F.col("depth") % HEIGHT == 0
    if deepest > HEIGHT:
        owner = F.when(top, F.struct("x", "y")).otherwise(F.col("above")[0])
        inside = (values.groupBy(owner.alias("top")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
                  .select("top.x", "top.y", "leaves", "saved"))
        sparse = steps.where(top).select("conv_id", (F.col("depth") / HEIGHT).cast("long").alias("depth"), "x", "y")
        tops = _with_ancestors(sparse).select(*NODE, "above").distinct().join(inside, ["x", "y"])
        whole = _subtree_sums(stored(tops, "trie-tops"), sparse, deepest // HEIGHT)
        # at the root all is counted from below, so only the tops of other bands pass their totals on
        lower = whole.select("x", "y", F.col("leaves").alias("l"), F.col("saved").alias("s"))
        sent = (values.join(lower, ["x", "y"], "left")
                .withColumns({"l": F.coalesce("l", "leaves"), "s": F.coalesce("s", "saved")}))
    else:
        sent = values.withColumns({"l": F.col("leaves"), "s": F.col("saved")})
    parent = F.size("above") - 1
    up = (sent.where(F.size("above") > 0)
          .select("l", "s", parent.alias("parent"), F.posexplode("above").alias("at", "to"))
          .select("to.x", "to.y", F.col("l").alias("leaves"), F.col("s").alias("saved"),
                  (F.col("at") == F.col("parent")).cast("long").alias("children")))
    own = values.select("x", "y", "leaves", "saved", F.lit(0).cast("long").alias("children"))
    return (own.union(up).groupBy("x", "y")
            .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.sum("children").alias("children")))


def _id_lists(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are joined in pieces first; the pieces pass through the hash one after the other, so a node where
    a third of all conversations end is never held as a whole.
    """
    pieces = (ends.groupBy("x", "y", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        result = lambda: pa.record_batch([[node[0]], [node[1]], [running.hexdigest()]], ["x", "y", "ends_sha256"])
        for batch in batches:
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if node == (x, y):
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    yield result()
                node, running = (x, y), hashlib.sha256(ids.encode())
        if node:
            yield result()

    return (pieces.repartition("x", "y").sortWithinPartitions("x", "y", "piece")
            .mapInArrow(hashed, "x long, y long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest member, ``depth`` the number of turns (0: the root, which all share),
    ``parent_conv_id`` the parent's ``conv_id``, ``n_convs`` the number of members.  ``n_leaves`` counts the
    childless nodes of the subtree and ``saved_tokens`` adds up, over the subtree, the bytes of each node's
    last text times the members that repeat it: what a cache of prefixes saves.  ``ends_sha256`` names the
    members that have no further turn.

    Turns are ordered by ``turn``, null first; turns with equal numbers (repeated rows too) all count, in the
    order of a hash of their content.  A null role or text is empty.  Rows without ``conv_id`` are left out.
    ``conversations`` may name ids (``conv_id``) that have no turns: they end at the root.  Other columns are
    ignored.  Without any conversation there are no nodes.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    slim = stored(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("again"), *reversed(said)).alias("b"),
        F.octet_length(said[1]).cast("long").alias("bytes")), "trie-turns")
    placed = row_numbers(slim, ["turn", "a", "b"], ["conv_id"], out="place").withColumn("depth", F.col("place") + 1)
    placed = stored(placed.select("conv_id", "depth", F.xxhash64("depth", "a", "b").alias("x"),
                                  F.xxhash64("b", "depth", "a").alias("y"), "bytes"), "trie-places")
    deepest = placed.agg(F.max("depth")).first()[0] or 0

    everyone = slim.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").where("conv_id is not null"))
    zero = F.lit(0).cast("long")
    roots = everyone.distinct().select("conv_id", zero.alias("depth"), zero.alias("x"), zero.alias("y"), zero.alias("bytes"))
    steps = stored(_with_ancestors(roots.unionByName(_running(placed, deepest))), "trie-steps")

    ends = (steps.groupBy("conv_id").agg(F.max(F.struct(*NODE, "above", "bytes")).alias("last"))
            .select("conv_id", "last.*"))
    ends = stored(ends, "trie-ends")
    counted = (steps.withColumns({"n": F.lit(1), "end": F.lit(0)})
               .unionByName(ends.withColumns({"n": F.lit(0), "end": F.lit(1)})))
    nodes = stored(counted.groupBy(*NODE, "above").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("end").alias("n_ends"),
        F.max("bytes").alias("bytes")), "trie-nodes")

    values = nodes.select(*NODE, "above", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    sums = _subtree_sums(values, steps.select("conv_id", *NODE), deepest)
    above = nodes.select(F.struct("x", "y").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, ["x", "y"]).join(_id_lists(ends), ["x", "y"], "left")
            .withColumn("parent", F.try_element_at("above", F.lit(-1))).join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
