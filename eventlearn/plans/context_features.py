"""A second feature set: when and where a device reports, and which apps it actively uses.

Four blocks follow each other: hour of day, weekday (Monday first), 0.1-degree cell, and active app.  All
devices' cells and apps have a place, so both splits share one layout.  Values are log2(1 + n).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.scalar import log_count
from eventlearn.operators.coding import apply_codes
from eventlearn.operators.ordering import dense_codes, row_numbers
from eventlearn.plans.dictionaries import group_codes
from eventlearn.plans.features import split_devices
from eventlearn.plans.usage import count_device_apps
from eventlearn.session import fresh_work_path
from eventlearn.sources.formats import write_libsvm
from eventlearn.sources.tables import Tables
from eventlearn.streaming.location_cells import located_cells

HOURS, WEEKDAYS = 24, 7


def context_entries(events: DataFrame, app_events: DataFrame) -> tuple[DataFrame, int]:
    """(``device_id``, ``place``, ``value``) for every device that reports, and the width of the layout."""
    reports = events.dropDuplicates(["event_id"])
    times = reports.select("device_id", F.explode(F.array(F.hour("timestamp"), HOURS + F.weekday("timestamp"))).alias("place"))
    located = located_cells(reports)
    cells = row_numbers(located.select("lon_cell", "lat_cell").distinct(), ["lon_cell", "lat_cell"], out="code")
    before_apps = HOURS + WEEKDAYS + cells.count()
    places = (located.join(cells, ["lon_cell", "lat_cell"])
              .select("device_id", (F.col("code") + HOURS + WEEKDAYS).cast("int").alias("place")))
    counted = times.union(places).where("place is not null").groupBy("device_id", "place").agg(F.count(F.lit(1)).alias("n"))

    codes = dense_codes(app_events.where("is_active = 1"), "app_id")
    apps = apply_codes(count_device_apps(app_events, events, active_only=True), codes, "app_id")
    apps = apps.select("device_id", (F.col("code") + before_apps).alias("place"), "n")
    entries = counted.union(apps).select("device_id", "place", log_count("n").alias("value"))
    return entries, before_apps + codes.count()


def context_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse context features of every train and test device; a device without reports has empty arrays.

    Both splits are also written as LibSVM text with one width: training rows with their class code, test rows
    with label 0.
    """
    t = Tables(spark, data_dir)
    entries, width = context_entries(t.events, t.app_events)
    vectors = entries.groupBy("device_id").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("x"))
    rows = (split_devices(t).join(group_codes(t.train).withColumnRenamed("code", "label"), "group", "left")
            .join(vectors, "device_id", "left")
            .select("split", "device_id", "row_id", "label", F.coalesce("x.place", F.array().cast("array<int>")).alias("indices"),
                    F.coalesce("x.value", F.array().cast("array<double>")).alias("values"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    folder = fresh_work_path(spark, "context_features")
    for split in ("train", "test"):
        write_libsvm(rows.where(F.col("split") == split), f"{folder}/{split}", width)
    return rows.select("split", "device_id", "indices", "values")


CONTEXT_FEATURE_MATRIX_SQL = """
WITH reports AS (SELECT DISTINCT ON (event_id) * FROM device_events),
located AS (
  SELECT device_id, floor(round(100 * longitude) / 10) / 10 AS lon, floor(round(100 * latitude) / 10) / 10 AS lat
  FROM reports WHERE isfinite(longitude) AND isfinite(latitude) AND NOT (longitude = 0 AND latitude = 0)),
cells AS (SELECT *, 30 + row_number() OVER (ORDER BY lon, lat) AS place FROM (SELECT DISTINCT lon, lat FROM located)),
apps AS (SELECT app_id, 30 + (SELECT COUNT(*) FROM cells) + row_number() OVER (ORDER BY app_id) AS place
         FROM (SELECT DISTINCT app_id FROM app_events WHERE is_active = 1)),
seen AS (
  SELECT device_id, hour(timestamp) AS place FROM reports
  UNION ALL SELECT device_id, 23 + isodow(timestamp) FROM reports
  UNION ALL SELECT device_id, place FROM located JOIN cells USING (lon, lat)
  UNION ALL SELECT device_id, place FROM app_events JOIN (SELECT DISTINCT event_id, device_id FROM device_events) USING (event_id)
            JOIN apps USING (app_id) WHERE is_active = 1),
entries AS (SELECT device_id, place::INTEGER AS place, log2(1 + COUNT(*)) AS value FROM seen WHERE place IS NOT NULL GROUP BY ALL),
vectors AS (SELECT device_id, list(place ORDER BY place) AS indices, list(value ORDER BY place) AS "values" FROM entries GROUP BY ALL)
SELECT split, device_id, coalesce(indices, []::INTEGER[]) AS indices, coalesce("values", []::DOUBLE[]) AS "values"
FROM (SELECT 'train' AS split, device_id FROM gender_age_train UNION ALL SELECT 'test', device_id FROM gender_age_test)
LEFT JOIN vectors USING (device_id)
"""
