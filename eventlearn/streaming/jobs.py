"""Structured Streaming jobs over the event logs.

Each job reads a raw table as a file stream (every new file under the table's
folder is a new piece of input), keeps its state in Spark's state store and
writes its result below the shared checkpoint folder.  Jobs run with the
``availableNow`` trigger: they take everything that has arrived, in as many
micro-batches as the source limits allow, and stop.  Running a job again with
the same output and checkpoint folders resumes where the last run stopped, so
rows are never emitted or counted twice.

Two kinds of outputs are written:

* append tables for deduplicated rows: each micro-batch is compared with what is stored already.  Device
  reports go through ``clean_reports``, which also keeps those that come too late;
* keyed tables for running counts.  The streaming aggregate runs in update
  mode; each micro-batch writes the keys it changed into a folder of its own
  (``batch=<id>``, overwritten if the batch is replayed after a failure), and
  the current table is the newest version of each key.  This is an upsert
  that needs no table format beyond Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlearn.functions.scalar import log_count
from eventlearn.operators.ordering import prefix_max
from eventlearn.plans.usage import event_devices
from eventlearn.session import path_exists, stable_key, work_path
from eventlearn.sources.tables import SCHEMAS, _check_and_select, read_table, table_path
from eventlearn.streaming.clean_reports import clean_reports, hourly_windows, keep_clean_reports, report_late

SESSION_GAP_MINUTES = 30


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a file stream, with its declared columns and types.

    The stream schema is taken from the files already present (footers only),
    then checked against the declared schema like a batch read.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _check_and_select(reader.parquet(_stream_path(spark, path)), name, SCHEMAS[name], [])


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream watches a folder; a table stored as one file is matched by a glob of itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Output and checkpoint home of one job over one set of inputs."""
    return work_path(spark, "streams", job, stable_key(*inputs))


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# keyed tables from update-mode aggregates


def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def keyed_changes(changes: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run an update-mode stream whose batches are upserts into a keyed table."""
    writer = changes.writeStream.outputMode("update").foreachBatch(_write_changes(path))
    return _run(writer, checkpoint)


def current_rows(spark: SparkSession, path: str, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest version of every key in a keyed table written by ``keyed_changes``."""
    if not path_exists(spark, path):
        return None
    log = spark.read.parquet(path)
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch")).alias("_v")
    latest = log.groupBy(*key).agg(newest)
    return latest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


# ---------------------------------------------------------------------------
# deduplication


def keep_new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the distinct usage rows of a micro-batch that no earlier one has stored below ``path``; return them.

    Only stored rows of the batch's own range of reports are compared, and no state grows with the stream.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates()
    if batch_id and path_exists(spark, path):
        low, high = batch.agg(F.min("event_id"), F.max("event_id")).first()
        stored = spark.read.schema(f"{_columns(batch)}, batch BIGINT").parquet(path).where(
            (F.col("batch") < batch_id) & (F.col("event_id").between(low, high) | F.col("event_id").isNull()))
        known = stored.select(*[F.col(c).alias(f"_{c}") for c in batch.columns])
        fresh = fresh.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in batch.columns], "left_anti")
    fresh.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return spark.read.schema(_columns(batch)).parquet(f"{path}/batch={batch_id}")


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def dedup_rows(rows: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct row once, in the order copies arrive."""
    def write(batch: DataFrame, batch_id: int) -> None:
        keep_new_rows(batch, batch_id, output)
    return _run(rows.writeStream.foreachBatch(write), checkpoint)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device reports with re-sent copies dropped by event_id, written as a stream."""
    home = job_folder(spark, "event_dedup", table_path(data_dir, "device_events"))
    keep_clean_reports(stream_table(spark, data_dir, "device_events"), home)
    report_late(spark, home)
    return clean_reports(spark, home).select(*SCHEMAS["device_events"].fieldNames())


def stream_app_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows with exact copies dropped before they reach downstream tables."""
    home = job_folder(spark, "app_event_dedup", table_path(data_dir, "app_events"))
    dedup_rows(stream_table(spark, data_dir, "app_events"), f"{home}/rows", f"{home}/rows_checkpoint")
    return spark.read.parquet(f"{home}/rows").select(*SCHEMAS["app_events"].fieldNames())


# ---------------------------------------------------------------------------
# running counts


def app_usage_totals(app_events: DataFrame, home: str) -> None:
    """Keep rows, active rows and distinct events per app as usage rows arrive.

    Two streams share the source: one counts every row, the other stores new
    (app_id, event_id) pairs and adds up how many each micro-batch brought.  Both
    aggregate partially before their shuffle, so a hot app costs one row per map task.
    """
    counts = app_events.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("is_active") == 1, 1).otherwise(0)).cast("bigint").alias("active_rows"))
    keyed_changes(counts, f"{home}/counts", f"{home}/counts_checkpoint")

    def add_events(batch: DataFrame, batch_id: int) -> None:
        pairs = keep_new_rows(batch, batch_id, f"{home}/pairs")
        _write_changes(f"{home}/new_events")(
            pairs.groupBy("app_id").agg(F.count(F.lit(1)).alias("events")), batch_id)

    _run(app_events.select("app_id", "event_id").writeStream.foreachBatch(add_events), f"{home}/pairs_checkpoint")


def stream_app_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of rows, active rows and distinct events per app."""
    home = job_folder(spark, "app_usage_totals", table_path(data_dir, "app_events"))
    app_usage_totals(stream_table(spark, data_dir, "app_events"), home)
    counts = current_rows(spark, f"{home}/counts", ["app_id"], ["rows", "active_rows"])
    if counts is None:
        return spark.createDataFrame([], "app_id BIGINT, rows BIGINT, active_rows BIGINT, events BIGINT")
    events = spark.read.parquet(f"{home}/new_events").groupBy("app_id").agg(F.sum("events").alias("events"))
    return counts.join(events, "app_id").select("app_id", "rows", "active_rows", "events")


def device_app_counts_stream(app_events: DataFrame, events: DataFrame, home: str) -> None:
    """Upsert device-by-app counts as usage rows stream past the static report table.

    The static side is the distinct (event_id, device_id) pairs; AQE broadcasts
    it only when its runtime size is under the broadcast threshold and
    otherwise shuffles both sides on event_id.
    """
    owned = app_events.select("event_id", "app_id").join(event_devices(events), "event_id")
    counts = owned.groupBy("device_id", "app_id").agg(F.count(F.lit(1)).alias("n"))
    keyed_changes(counts, f"{home}/counts", f"{home}/checkpoint")


def stream_device_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-by-app usage counts kept up to date from the usage stream."""
    home = job_folder(spark, "device_app_counts", table_path(data_dir, "app_events"),
                      table_path(data_dir, "device_events"))
    device_app_counts_stream(stream_table(spark, data_dir, "app_events"),
                             read_table(spark, data_dir, "device_events"), home)
    counts = current_rows(spark, f"{home}/counts", ["device_id", "app_id"], ["n"])
    if counts is None:
        return spark.createDataFrame([], "device_id BIGINT, app_id BIGINT, n BIGINT, weight DOUBLE")
    return counts.withColumn("weight", log_count("n"))


def device_first_seen_stream(events: DataFrame, known_devices: DataFrame, home: str) -> None:
    """Upsert first and last report times per device, flagged against the known devices.

    The flag is joined per micro-batch to the changed devices only, so the
    static lookup is read against a batch's updates, not the whole stream.
    """
    spans = events.groupBy("device_id").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.min("event_id").alias("first_event_id"))
    known = known_devices.select("device_id").distinct().withColumn("known", F.lit(True))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.join(known, "device_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
        flagged.write.mode("overwrite").parquet(f"{home}/devices/batch={batch_id}")

    _run(spans.writeStream.outputMode("update").foreachBatch(upsert), f"{home}/checkpoint")


def stream_device_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last report time of each device, kept current from the report stream."""
    home = job_folder(spark, "device_first_seen", table_path(data_dir, "device_events"),
                      table_path(data_dir, "gender_age_train"), table_path(data_dir, "gender_age_test"))
    known = (read_table(spark, data_dir, "gender_age_train").select("device_id")
             .unionByName(read_table(spark, data_dir, "gender_age_test").select("device_id")))
    device_first_seen_stream(stream_table(spark, data_dir, "device_events"), known, home)
    rows = current_rows(spark, f"{home}/devices", ["device_id"],
                        ["first_seen", "last_seen", "first_event_id", "known"])
    if rows is None:
        return spark.createDataFrame(
            [], "device_id BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, "
                "first_event_id BIGINT, known BOOLEAN")
    return rows


# ---------------------------------------------------------------------------
# event-time windows


def stream_hourly_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's distinct reports per hour of event time, counted from the report stream."""
    home = job_folder(spark, "hourly_device_events", table_path(data_dir, "device_events"))
    keep_clean_reports(stream_table(spark, data_dir, "device_events"), home)
    report_late(spark, home)
    return hourly_windows(spark, home)


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Split each device's reports into sessions at idle gaps of ``gap_minutes`` or more.

    A report opens a new session when it comes ``gap_minutes`` or more after
    the previous report of its device.  The flag and its running sum are
    window functions over (device_id, timestamp), and the sessions are one
    hash aggregate over (device_id, session number).
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    by_time = Window.partitionBy("device_id").orderBy("timestamp", "event_id")
    prev = F.lag("timestamp").over(by_time)
    opened = events.withColumn("_new", F.when(prev.isNull() | (F.col("timestamp") >= prev + gap), 1).otherwise(0))
    numbered = opened.withColumn("_session", F.sum("_new").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = numbered.groupBy("device_id", "_session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("events"))
    return grouped.select("device_id", "session_start", (F.col("_last") + gap).alias("session_end"), "events")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each device's reports, built from the deduplicated report stream.

    Spark's session windows only run in append mode, which would keep the
    newest sessions open at the end of an ``availableNow`` run; so the stream
    writes first copies of each report, and the sessions are cut from that
    table.
    """
    home = job_folder(spark, "device_sessions", table_path(data_dir, "device_events"))
    keep_clean_reports(stream_table(spark, data_dir, "device_events"), home)
    report_late(spark, home)
    return sessions(clean_reports(spark, home))


# ---------------------------------------------------------------------------
# lateness audit


def late_event_audit(events: DataFrame, allowance_minutes: int = 60) -> DataFrame:
    """Per hour of event time: reports, and reports a stream with the allowance would drop.

    Reports are taken in stored order, the order a file stream reads them.  A
    report is late when it is older than the newest timestamp before it minus
    the allowance: the watermark of a stream that advanced after every row,
    the strictest case.  The running maximum is a range-partitioned prefix
    scan, so no task holds more than its own range.
    """
    allowance = F.expr(f"INTERVAL {int(allowance_minutes)} MINUTES")
    scanned = prefix_max(events.select("position", "timestamp"), ["position"], "timestamp", "_newest")
    flagged = scanned.withColumn(
        "_late", F.when(F.col("timestamp") < F.col("_newest") - allowance, 1).otherwise(0))
    return flagged.groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("_late").cast("bigint").alias("late_reports"),
        F.lit(int(allowance_minutes)).alias("allowance_minutes"))


def stream_late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reports per hour a one-hour lateness allowance would drop."""
    return late_event_audit(read_table(spark, data_dir, "device_events", with_position=True))


# ---------------------------------------------------------------------------
# reference SQL: what each job's final table holds once the whole input has streamed

STREAM_EVENT_DEDUP_SQL = """
SELECT DISTINCT ON (event_id) event_id, device_id, timestamp, longitude, latitude
FROM device_events
"""

STREAM_APP_EVENT_DEDUP_SQL = """
SELECT DISTINCT event_id, app_id, is_installed, is_active FROM app_events
"""

STREAM_APP_USAGE_TOTALS_SQL = """
SELECT app_id, COUNT(*)::BIGINT AS rows,
       SUM(CASE WHEN is_active = 1 THEN 1 ELSE 0 END)::BIGINT AS active_rows,
       COUNT(DISTINCT event_id)::BIGINT AS events
FROM app_events GROUP BY app_id
"""

STREAM_DEVICE_APP_COUNTS_SQL = """
SELECT e.device_id, a.app_id, COUNT(*)::BIGINT AS n, log2(1 + COUNT(*)) AS weight
FROM app_events a
JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
GROUP BY e.device_id, a.app_id
"""

STREAM_DEVICE_FIRST_SEEN_SQL = """
SELECT d.device_id, MIN(d.timestamp) AS first_seen, MAX(d.timestamp) AS last_seen,
       MIN(d.event_id) AS first_event_id,
       d.device_id IN (SELECT device_id FROM gender_age_train WHERE device_id IS NOT NULL
                       UNION SELECT device_id FROM gender_age_test WHERE device_id IS NOT NULL) AS known
FROM device_events d GROUP BY d.device_id
"""

STREAM_HOURLY_DEVICE_EVENTS_SQL = """
SELECT device_id, date_trunc('hour', timestamp) AS window_start,
       date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end,
       COUNT(DISTINCT event_id)::BIGINT AS events
FROM (SELECT DISTINCT ON (event_id) * FROM device_events)
WHERE timestamp IS NOT NULL
GROUP BY ALL
"""

STREAM_DEVICE_SESSIONS_SQL = """
WITH firsts AS (SELECT DISTINCT ON (event_id) * FROM device_events),
flagged AS (
  SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                   OR timestamp >= lag(timestamp) OVER w + INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS new
  FROM firsts WINDOW w AS (PARTITION BY device_id ORDER BY timestamp, event_id)),
numbered AS (
  SELECT *, SUM(new) OVER (PARTITION BY device_id ORDER BY timestamp, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM flagged)
SELECT device_id, MIN(timestamp) AS session_start, MAX(timestamp) + INTERVAL 30 MINUTES AS session_end,
       COUNT(*)::BIGINT AS events
FROM numbered GROUP BY device_id, s
"""
