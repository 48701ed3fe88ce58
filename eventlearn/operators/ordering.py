"""Exact, gapless numbering that stays distributed at any size.

``Window.orderBy(...)`` with no partition key moves every row into one task.
``row_numbers`` range partitions the rows on the sort key instead; each
partition numbers its rows locally, and a small table of per-partition counts
(one row per partition and group) turns local numbers into global ones.  The range-partitioned table is written once to the shared work folder,
so the partition bounds the counts describe are the bounds the numbers were
taken from, even if executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.session import fresh_work_path


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions_for(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def row_numbers(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                out: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based rank of each row within its group, by ``order_by``.

    The order must be total (ties make the numbering arbitrary, as in SQL).
    Groups may be few and huge: one group holding a third of all rows is
    spread over many range partitions rather than one task.
    """
    order_by, group_by = list(order_by), list(group_by)
    n = _partitions_for(df, num_partitions)
    spark = df.sparkSession
    keys = group_by + order_by
    pid = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(n, *_as_cols(keys))
        .sortWithinPartitions(*_as_cols(keys))
        .withColumn("_pid", pid)
        # monotonically_increasing_id is (partition id << 33) + record number in
        # the partition; taken right after the local sort it is the local rank.
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))
    )
    path = fresh_work_path(spark, "ranked")
    ranged.write.parquet(path)
    ranged = spark.read.parquet(path)
    stats = ranged.groupBy("_pid", *group_by).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*group_by) if group_by else Window).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # rows without a group number as one group of their own
    stats = stats.select(F.col("_pid").alias("_from"), *[F.col(c).alias(f"_group_{c}") for c in group_by],
                         "_first", "_before")
    if not group_by:
        # one row per partition: a proven bound, safe to broadcast
        stats = F.broadcast(stats)
    same = F.col("_pid") == F.col("_from")
    for c in group_by:
        same &= F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    return ranged.join(stats, same).select(*df.columns, (F.col("_before") + F.col("_local") - F.col("_first"))
                                           .cast("bigint").alias(out))


def dense_codes(df: DataFrame, value_col: str, code_col: str = "code",
                num_partitions: int | None = None) -> DataFrame:
    """Map the distinct non-null values of ``value_col`` to 0..k-1 in natural order.

    Numbers sort numerically (negative first) and strings by code point, so
    codes never depend on how the values are spelled as text.  Returns
    ``(value_col, code_col INT)``.
    """
    distinct = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    coded = row_numbers(distinct, [value_col], out=code_col, num_partitions=num_partitions)
    return coded.select(value_col, F.col(code_col).cast("int").alias(code_col))


def first_rows(df: DataFrame, key: Sequence[str], order_col: str, keep: Sequence[str]) -> DataFrame:
    """Keep, per key, the whole row with the smallest ``order_col``.

    Done as one hash aggregate of ``min(struct(order, ...))``: partial
    aggregation runs before the shuffle, so a key with millions of rows sends
    one candidate per map task rather than all its rows.
    """
    packed = F.min(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in keep])).alias("_first")
    picked = df.groupBy(*key).agg(packed)
    return picked.select(*key, *[F.col(f"_first.{c}").alias(c) for c in keep],
                         F.col("_first._o").alias(order_col))


def prefix_max(df: DataFrame, order_by: Sequence[str], value: str, out: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly before each row.

    Global order is ``order_by`` (total).  Rows are range partitioned once and
    the partitioned table is written to the work folder; each partition takes a
    running maximum of its own rows, and a table of one maximum per partition
    supplies what came before the partition.  No task sees more than its range.
    """
    spark = df.sparkSession
    n = _partitions_for(df, num_partitions)
    ranged = df.repartitionByRange(n, *_as_cols(order_by)).withColumn("_pid", F.spark_partition_id())
    path = fresh_work_path(spark, "scanned")
    ranged.write.parquet(path)
    ranged = spark.read.parquet(path)
    inside = Window.partitionBy("_pid").orderBy(*_as_cols(order_by)).rowsBetween(Window.unboundedPreceding, -1)
    per_part = ranged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a proven bound, safe to broadcast
    carried = F.broadcast(per_part.select("_pid", F.max("_pmax").over(before).alias("_carry")))
    scanned = ranged.withColumn("_inner", F.max(value).over(inside)).join(carried, "_pid")
    return scanned.withColumn(out, F.greatest("_inner", "_carry")).drop("_pid", "_inner", "_carry")
