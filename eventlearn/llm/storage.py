"""Intermediate tables in the cluster's shared folder, and readers of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.session import fresh_work_path

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Words of 64 bits in the filter that tells which documents are still needed.
WORDS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread of the files, not the work before them.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "corpus", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those ``rows`` that may be in ``wanted`` (by ``row``), so that the others needn't be shuffled.

    Wanted rows set bits of a filter that has the same size for any input; few others fall on a set bit until
    there are tens of millions.
    """
    place = F.pmod("row", F.lit(WORDS * 64))
    word, bit = F.floor(place / 64), F.expr(f"shiftleft(1L, CAST(pmod(row, {WORDS * 64}) % 64 AS INT))")
    bits = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (rows.withColumn("_word", word).join(F.broadcast(bits), "_word")
            .where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits"))
