"""Device reports without re-sent copies, kept complete however late a report comes.

Spark drops rows behind a stream's watermark.  Here every report is kept: each micro-batch is compared with
the stored reports of its own days, so a copy is known at any age and no state grows with the stream.  A
report that is older than the lateness allowance when it first arrives is stored with ``late`` set, apart
from the others.

Below the job's folder, each micro-batch writes its own part of these tables, replaced if the batch is run
again after a failure:

* ``reports``: first copies, by lateness and day of their timestamp;
* ``progress``: the newest timestamp up to then;
* ``windows``: hours that the allowance has passed, counted per device and never changed later.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.session import path_exists
from eventlearn.sources.tables import SCHEMAS

LATENESS_HOURS = 48
PARTS = "late BOOLEAN, day STRING, batch BIGINT"
WINDOWS = "device_id BIGINT, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, events BIGINT"


class LateReportsWarning(UserWarning):
    """Reports came later than the allowance; they are kept and counted."""


def _stored(spark: SparkSession, path: str, columns: str, before: int | None = None) -> DataFrame:
    """The parts written by batches ``before`` this one (all if None); no rows if there is none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(columns).parquet(path)
    return rows if before is None else rows.where(F.col("batch") < before)


def _columns() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["device_events"].fields) + ", " + PARTS


def clean_reports(spark: SparkSession, home: str) -> DataFrame:
    """Every distinct report so far, with ``late``."""
    return _stored(spark, f"{home}/reports", _columns())


def _newest(spark: SparkSession, home: str, before: int | None = None):
    progress = _stored(spark, f"{home}/progress", "newest TIMESTAMP_NTZ, batch BIGINT", before)
    return progress.agg(F.max("newest")).first()[0]


def _day(timestamp: str) -> Column:
    return F.coalesce(F.date_format(timestamp, "yyyy-MM-dd"), F.lit("none"))


def hourly_counts(reports: DataFrame) -> DataFrame:
    """Reports per device and hour; those without a time are in no hour."""
    hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz")
    counts = (reports.where("timestamp IS NOT NULL").groupBy("device_id", hour.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("events")))
    return counts.select("device_id", "window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "events")


def _finished(newest, hours: int) -> Column:
    """The hour before which no report is on time any more."""
    return F.date_trunc("hour", F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(hours)} HOURS")).cast(
        "timestamp_ntz")


def keep_clean_reports(reports: DataFrame, home: str, hours: int = LATENESS_HOURS) -> None:
    """Take what has arrived on the stream ``reports`` into the tables below ``home``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = _newest(spark, home, batch_id)
        own = batch.withColumn("day", _day("timestamp")).dropDuplicates(["event_id"])
        days = [r["day"] for r in own.select("day").distinct().collect()]
        known = _stored(spark, f"{home}/reports", _columns(), batch_id).where(F.col("day").isin(days))
        fresh = own.join(known.select(F.col("event_id").alias("_known")), F.col("event_id").eqNullSafe(F.col("_known")),
                         "left_anti")
        late = F.coalesce(F.col("timestamp") < _finished(newest, hours), F.lit(False))
        (fresh.withColumn("late", late).write.mode("overwrite").partitionBy("late", "day")
         .parquet(f"{home}/reports/batch={batch_id}"))

        latest = batch.agg(F.greatest(F.max("timestamp"), F.lit(newest).cast("timestamp_ntz")).alias("newest"))
        latest.write.mode("overwrite").parquet(f"{home}/progress/batch={batch_id}")
        until, since = _finished(_newest(spark, home, batch_id + 1), hours), _finished(newest, hours)
        on_time = clean_reports(spark, home).where(~F.col("late") & (F.col("day") <= _day(until)))
        done = on_time.where((F.col("timestamp") < until) & F.coalesce(F.col("timestamp") >= since, F.lit(True)))
        hourly_counts(done).write.mode("overwrite").parquet(f"{home}/windows/batch={batch_id}")

    (reports.writeStream.foreachBatch(write).option("checkpointLocation", f"{home}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def report_late(spark: SparkSession, home: str) -> int:
    """How many reports ever came too late; warns on every run while there are any."""
    late = clean_reports(spark, home).where("late").count()
    if late:
        warnings.warn(f"{late} reports came later than the allowance; see late=true below {home}/reports",
                      LateReportsWarning, stacklevel=2)
    return late


def hourly_windows(spark: SparkSession, home: str, hours: int = LATENESS_HOURS) -> DataFrame:
    """Finished hours as they were appended, hours still open, and late reports added to theirs."""
    reports = clean_reports(spark, home)
    until = _finished(_newest(spark, home), hours)
    still_open = reports.where(F.col("late") | F.coalesce(F.col("timestamp") >= until, F.lit(True)))
    finished = _stored(spark, f"{home}/windows", WINDOWS + ", batch BIGINT").drop("batch")
    return (finished.unionByName(hourly_counts(still_open)).groupBy("device_id", "window_start", "window_end")
            .agg(F.sum("events").alias("events")))
