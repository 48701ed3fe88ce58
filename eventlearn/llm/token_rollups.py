"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes adds the tokens of new texts, takes away those of deleted ones and does both for
revised ones; totals are sums of all changes, so no batch reads old documents again.  A batch is written
under a name of its own and counts once a line in the ``commits`` table names it.  Sending a batch again
changes nothing, and what a broken attempt has left is never counted.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.words import small_batches

GROUP = ["source", "lang", "tokenizer"]
#: How the vocabularies' rank files expect text to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def with_token_counts(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``tokens``: the length of ``text`` under the rank file ``tokenizer`` of ``folder``.

    ``tokenizer`` is a file name without its ending; a null text or tokenizer has no tokens.
    """
    names = sorted(r[0] for r in rows.select("tokenizer").distinct().collect() if r[0] is not None)
    for name in names:
        rows.sparkSession.sparkContext.addFile(f"{folder}/{name}.tiktoken")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        encoders = {}
        for name in names:
            with open(SparkFiles.get(f"{name}.tiktoken"), "rb") as file:
                ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
            encoders[name] = Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in small_batches(batches):
            tokens = [len(encoders[k].encode_ordinary(t)) if t and k is not None else 0
                      for k, t in zip(batch.column("tokenizer").to_pylist(), batch.column("text").to_pylist())]
            yield batch.append_column("tokens", pa.array(tokens, pa.int64()))

    return rows.mapInArrow(count, rows.select("*", F.lit(0).cast("long").alias("tokens")).schema)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def commit_changes(changes: DataFrame, store: str, batch: str) -> bool:
    """Add one batch to ``store``; False if it was there already.

    ``changes`` has ``sign`` (1: the text came, -1: it went), ``tokens`` and the group's columns; a
    revision is one row of each sign.  Null groups are groups of their own.
    """
    spark = changes.sparkSession
    commits = _read(spark, f"{store}/commits")
    if commits is not None and not commits.where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    (changes.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"),
                                 F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))
     .withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{store}/changes"))
    (spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1)
     .write.mode("append").parquet(f"{store}/commits"))
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each group over all batches; groups that have gone to zero stay out.

    Where two writers committed one batch at the same time, one attempt counts.
    """
    counted = _read(spark, f"{store}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (_read(spark, f"{store}/changes").join(counted, "attempt").groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))
