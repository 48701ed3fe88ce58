"""How devices use apps: ownership of usage rows and per-device counts.

The usage log (``app_events``) lists apps per report; reports
(``device_events``) name the device.  Reports can be re-sent, so a report's
rows are reduced to one (event_id, device_id) pair before any join: a re-sent
report must never multiply the usage rows that point to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.functions.scalar import log_count
from eventlearn.sources.tables import Tables


def event_devices(events: DataFrame) -> DataFrame:
    """One (event_id, device_id) row per report; re-sent copies collapse."""
    return events.select("event_id", "device_id").distinct()


def attach_event_owner(app_events: DataFrame, events: DataFrame, how: str = "left") -> DataFrame:
    """Add the reporting device to each usage row through its event.

    ``how="left"`` keeps usage rows whose report is missing (device_id null);
    ``how="inner"`` drops them.
    """
    return app_events.join(event_devices(events), "event_id", how)


def count_device_apps(app_events: DataFrame, events: DataFrame, active_only: bool = False) -> DataFrame:
    """(device_id, app_id, n, weight): usage rows per device and app.

    Every row counts, copies included; rows of missing reports are dropped.
    The aggregate is partial before the shuffle, so a device with thousands of
    reports or an app in a tenth of all rows costs one row per map task.
    """
    rows = app_events
    if active_only:
        rows = rows.where(F.col("is_active") == 1)
    owned = attach_event_owner(rows.select("event_id", "app_id"), events, "inner")
    counts = owned.groupBy("device_id", "app_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("weight", log_count("n"))


def observed_item_tags(app_labels: DataFrame, app_events: DataFrame) -> DataFrame:
    """App-label rows whose app occurs in the usage log; duplicated mappings stay."""
    used = app_events.select("app_id").distinct()  # the usage log itself isn't shuffled
    return app_labels.join(used, "app_id", "left_semi")


def count_device_labels(device_apps: DataFrame, app_labels: DataFrame) -> DataFrame:
    """(device_id, label_id, n, weight) from each device's distinct apps.

    How often an app was used does not matter; a duplicated mapping row
    matches twice.  Skewed apps (one app in a tenth of all rows) are split at
    run time by AQE's skew-join handling.
    """
    pairs = device_apps.select("device_id", "app_id").distinct()
    expanded = pairs.join(app_labels.select("app_id", "label_id"), "app_id", "inner")
    counts = expanded.groupBy("device_id", "label_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("weight", log_count("n"))


# ---- jobs over a data folder ------------------------------------------------

def app_event_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usage row with the device that reported it (null when the report is lost)."""
    t = Tables(spark, data_dir)
    owned = attach_event_owner(t.app_events.select("event_id", "app_id", "is_active"), t.events)
    return owned.select("event_id", "app_id", "is_active", "device_id")


APP_EVENT_OWNER_SQL = """
SELECT a.event_id, a.app_id, a.is_active, e.device_id
FROM app_events a
LEFT JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
"""


def device_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows per device and app with the log-damped weight."""
    t = Tables(spark, data_dir)
    return count_device_apps(t.app_events, t.events).select("device_id", "app_id", "n", "weight")


DEVICE_APP_COUNTS_SQL = """
SELECT e.device_id, a.app_id, COUNT(*)::BIGINT AS n, log2(1 + COUNT(*)) AS weight
FROM app_events a
JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
GROUP BY e.device_id, a.app_id
"""


def device_active_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """As device_app_counts, counting only rows where the app was in use."""
    t = Tables(spark, data_dir)
    return count_device_apps(t.app_events, t.events, active_only=True).select(
        "device_id", "app_id", "n", "weight")


DEVICE_ACTIVE_APP_COUNTS_SQL = """
SELECT e.device_id, a.app_id, COUNT(*)::BIGINT AS n, log2(1 + COUNT(*)) AS weight
FROM app_events a
JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
WHERE a.is_active = 1
GROUP BY e.device_id, a.app_id
"""


def observed_app_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-label mappings of apps that occur in the usage log, copies kept."""
    t = Tables(spark, data_dir)
    return observed_item_tags(t.app_labels, t.app_events).select("app_id", "label_id")


OBSERVED_APP_LABELS_SQL = """
SELECT app_id, label_id FROM app_labels
WHERE app_id IN (SELECT app_id FROM app_events)
"""


def device_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mappings reached per device through its distinct apps."""
    t = Tables(spark, data_dir)
    apps = count_device_apps(t.app_events, t.events)
    return count_device_labels(apps, t.app_labels).select("device_id", "label_id", "n", "weight")


DEVICE_LABEL_COUNTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT e.device_id, a.app_id
  FROM app_events a
  JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
)
SELECT p.device_id, l.label_id, COUNT(*)::BIGINT AS n, log2(1 + COUNT(*)) AS weight
FROM pairs p JOIN app_labels l USING (app_id)
GROUP BY p.device_id, l.label_id
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five device-app counts by device_id, then app_id, for a quick look.

    ``orderBy(...).limit(5)`` plans as a top-k: each task keeps five rows.
    """
    counts = device_app_counts(spark, data_dir)
    top = counts.orderBy("device_id", "app_id").limit(5)
    return top.select(
        # five rows: the window runs on the top-k result only
        F.row_number().over(Window.orderBy("device_id", "app_id")).cast("int").alias("position"),
        "device_id", "app_id", "n")


PREVIEW_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY device_id, app_id))::INTEGER AS position, device_id, app_id, n
FROM (
  SELECT e.device_id, a.app_id, COUNT(*)::BIGINT AS n
  FROM app_events a
  JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
  GROUP BY e.device_id, a.app_id
  ORDER BY e.device_id, a.app_id
  LIMIT 5
)
"""
