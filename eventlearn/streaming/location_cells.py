"""Where devices report from: counts per 0.1-degree cell and the home cell, kept current from a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.streaming.jobs import job_folder, stream_table
from eventlearn.sources.keyed_table import KeyedTable
from eventlearn.sources.tables import table_path

CELL = ["device_id", "lon_cell", "lat_cell"]
SCHEMA = "device_id BIGINT, lon_cell DOUBLE, lat_cell DOUBLE, events BIGINT, home BOOLEAN"


def _cell(degrees: str) -> Column:
    return F.floor(F.round(F.col(degrees) * 100) / 10) / 10


def located_cells(events: DataFrame) -> DataFrame:
    """``event_id`` and cell of the reports that have a position; 0, 0 stands for none."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf")) for c in ("longitude", "latitude")]
    return (events.where(finite[0] & finite[1] & ~((F.col("longitude") == 0) & (F.col("latitude") == 0)))
            .select("event_id", "device_id", _cell("longitude").alias("lon_cell"), _cell("latitude").alias("lat_cell")))


def with_home(rows: DataFrame) -> DataFrame:
    """Counts added up by cell; each device's ``home`` is the cell with most reports, then the smallest."""
    best = Window.partitionBy("device_id").orderBy(F.desc("events"), "lon_cell", "lat_cell")
    return rows.groupBy(*CELL).agg(F.sum("events").alias("events")).withColumn("home", F.row_number().over(best) == 1)


def keep_location_cells(events: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Add the reports that have arrived to ``table``; copies of an event count once, however late they come.

    A micro-batch touches only the buckets of its devices.  It is applied under its number, so one that is
    repeated after a stop isn't counted twice.  The stream remembers every located ``event_id``.
    """
    def add(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy(*CELL).agg(F.count(F.lit(1)).alias("events")).withColumn("home", F.lit(False))
        table.update(str(number), counts, with_home)

    first = located_cells(events).dropDuplicates(["event_id"])
    (first.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def stream_device_location_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per device and cell, with the home cell, after all reports that have arrived."""
    home = job_folder(spark, "location_cells", table_path(data_dir, "device_events"))
    table = KeyedTable(spark, f"{home}/cells", SCHEMA, ["device_id"])
    keep_location_cells(stream_table(spark, data_dir, "device_events"), table, f"{home}/checkpoint")
    return table.rows()


STREAM_DEVICE_LOCATION_CELLS_SQL = """
WITH located AS (
  SELECT DISTINCT ON (event_id) device_id, floor(round(100 * longitude) / 10) / 10 AS lon_cell,
         floor(round(100 * latitude) / 10) / 10 AS lat_cell
  FROM device_events
  WHERE isfinite(longitude) AND isfinite(latitude) AND NOT (longitude = 0 AND latitude = 0)),
counts AS (SELECT device_id, lon_cell, lat_cell, COUNT(*)::BIGINT AS events FROM located GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY events DESC, lon_cell, lat_cell) = 1 AS home FROM counts
"""
