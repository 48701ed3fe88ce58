"""A stored table whose rows are updated by key, one named batch at a time.

Rows lie in buckets by a hash of ``bucket_by``.  A batch rewrites only the buckets it has rows for; the others
stay as they are.  After a batch, a small state file names the folder of every bucket and all batches applied so
far.  It is written last, so a batch that was interrupted leaves nothing but unused files, and one that comes
again changes nothing.  A table has one writer at a time; readers see the last whole state.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """The table under ``path`` with the columns of ``schema``.

    A bucket is rewritten by one task, so ``buckets`` should grow with the expected size; it is fixed when the
    table gets its first batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket_by: Iterable[str], buckets: int = 32):
        self.spark, self.path, self.schema = spark, path, schema
        self.bucket_by, self.buckets = list(bucket_by), buckets
        self.columns = spark.createDataFrame([], schema).columns

    def _state(self) -> dict:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/states/*/_SUCCESS")
        files = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
        names = sorted(f.getPath().getParent().getName() for f in files or [])
        if not names:
            return {"number": 0, "buckets": self.buckets, "folders": {}, "batches": []}
        return json.loads(self.spark.read.text(f"{self.path}/states/{names[-1]}").first()[0])

    def batches(self) -> list[str]:
        """The names of all batches applied so far, in their order."""
        return self._state()["batches"]

    def _rows(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/rows/{folder}/_bucket={bucket}" for bucket, folder in folders.items()))

    def rows(self) -> DataFrame:
        """The current rows."""
        return self._rows(self._state()["folders"])

    def update(self, batch: str, changes: DataFrame | None = None,
               combine: Callable[[DataFrame], DataFrame] | None = None, notes: Iterable[str] = ()) -> bool:
        """Apply ``changes`` under the name ``batch``, unless that was done before; say whether it was needed.

        ``combine`` gets the old rows of the touched buckets and the changes, told apart by ``_new``, and returns
        the rows to keep.  It may replace rows and add some, but leaves no bucket empty.  ``notes`` are names that
        count as applied together with this batch.
        """
        state = self._state()
        if batch in state["batches"]:
            return False
        if changes is not None:
            name = uuid.uuid4().hex
            bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(state["buckets"]))
            # written once: the changes may come from a stream, whose batch should be computed a single time
            changes.select(*self.columns, bucket.alias("_bucket")).write.parquet(f"{self.path}/changes/{name}")
            changes = self.spark.read.parquet(f"{self.path}/changes/{name}")
            touched = [str(r["_bucket"]) for r in changes.select("_bucket").distinct().collect()]
            old = self._rows({b: f for b, f in state["folders"].items() if b in touched})
            both = (old.withColumn("_new", F.lit(False))
                    .unionByName(changes.select(*self.columns).withColumn("_new", F.lit(True))))
            if touched:
                (combine(both).select(*self.columns, bucket.alias("_bucket")).repartition("_bucket")
                 .write.partitionBy("_bucket").parquet(f"{self.path}/rows/{name}"))
            state["folders"].update(dict.fromkeys(touched, name))
        state["number"] += 1
        state["batches"] += [batch, *notes]
        (self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
         .write.text(f"{self.path}/states/{state['number']:010d}-{uuid.uuid4().hex}"))
        return True
