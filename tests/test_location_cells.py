"""Streamed location cells: the same rows however reports are cut into batches, and no double counts after a stop."""

import os
import random

import pytest
from pyspark.sql import functions as F

from eventlearn.plans.reports import device_home_cell
from eventlearn.sources.keyed_table import KeyedTable
from eventlearn.streaming import location_cells as cells
from eventlearn.streaming.jobs import stream_table
from oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cells_match_reference_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    expected = duckdb_frame(cells.STREAM_DEVICE_LOCATION_CELLS_SQL, data_dir)
    assert_same_rows(cells.stream_device_location_cells(spark, data_dir), expected)
    assert_same_rows(cells.stream_device_location_cells(spark, data_dir), expected)  # nothing new has arrived


def test_batches_in_any_order_give_the_home_cells(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    events = spark.read.parquet(f"{source}/device_events.parquet")
    parts = list(range(6))
    random.Random(1).shuffle(parts)
    table = KeyedTable(spark, str(tmp_path / "cells"), cells.SCHEMA, ["device_id"], buckets=4)
    for half in (parts[:3], parts[3:]):  # the second half arrives after a stop
        for part in half:
            (events.where(F.pmod("event_id", F.lit(6)) == part).coalesce(1)
             .write.mode("append").parquet(str(tmp_path / "device_events.parquet")))
        stream = stream_table(spark, str(tmp_path), "device_events", max_files_per_trigger=1)
        cells.keep_location_cells(stream, table, str(tmp_path / "checkpoint"))
    assert len(table.batches()) == 6
    home = table.rows().where("home").select("device_id", "lon_cell", "lat_cell", "events")
    assert_same_rows(home, device_home_cell(spark, source).drop("located").toPandas())
