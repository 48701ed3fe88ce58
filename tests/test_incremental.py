"""Daily merges into the stored device-by-app table: exact result, upsert rules and replay."""

import datetime as dt
import os

import pytest

from eventlearn.plans import incremental
from eventlearn.session import fresh_work_path
from eventlearn.sources.keyed_table import KeyedTable
from eventlearn.sources.tables import SCHEMAS
from oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_table_equals_reference_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    expected = duckdb_frame(incremental.DEVICE_APP_COUNTS_MERGE_SQL, data_dir)
    assert_same_rows(incremental.device_app_counts_merge(spark, data_dir), expected)
    # a second run finds every day committed and changes nothing
    assert_same_rows(incremental.device_app_counts_merge(spark, data_dir), expected)


def _table(spark):
    return KeyedTable(spark, fresh_work_path(spark, "merge-test"), incremental.COUNTS, ["device_id"], buckets=4)


def _rows(table):
    return sorted(map(tuple, table.rows().collect()))


def test_merge_adds_existing_keys_and_inserts_new_ones(spark):
    d1, d2 = dt.date(2016, 5, 1), dt.date(2016, 5, 2)
    table = _table(spark)
    assert _rows(table) == []
    table.update("one", spark.createDataFrame([(1, 10, 3, d1), (1, 11, 1, d1)], incremental.COUNTS), incremental.add_counts)
    today = spark.createDataFrame([(1, 10, 2, d2), (2, 10, 5, d2)], incremental.COUNTS)
    for needed in (True, False):
        assert table.update("two", today, incremental.add_counts) == needed
        assert _rows(table) == [(1, 10, 5, d2), (1, 11, 1, d1), (2, 10, 5, d2)]


def test_a_batch_rewrites_only_its_buckets(spark):
    table = _table(spark)
    many = spark.range(50).selectExpr("id AS device_id", "1L AS app_id", "1L AS n", "DATE'2016-05-01' AS last_day")
    table.update("all", many, incremental.add_counts)
    before = set(table.rows().inputFiles())
    table.update("one", many.where("device_id = 7"), incremental.add_counts)
    assert len(before) == 4 and len(before & set(table.rows().inputFiles())) == 3
    assert table.rows().agg({"n": "sum"}).first()[0] == 51


def test_replaying_days_after_a_restart_changes_nothing(spark):
    d1, d2 = dt.date(2016, 5, 1), dt.date(2016, 5, 2)
    daily = spark.createDataFrame([(d1, 1, 10, 2), (d2, 1, 10, 1), (None, 3, 30, 4), (d2, 2, 20, 1)],
                                  "day date, device_id long, app_id long, n long")
    table = _table(spark)
    incremental.stage_load(table, daily, ["some file"])
    load = table.batches()[0]
    # stopped after the first of three slices
    table.update(f"{load} undated", incremental.load_days(table, load)["undated"], incremental.add_counts)
    for _ in range(2):
        incremental.merge_loads(table)
        assert _rows(table) == [(1, 10, 3, d2), (2, 20, 1, d2), (3, 30, 4, None)]


def test_only_new_files_are_merged(spark, tmp_path):
    """Made-up usage that arrives in two files."""
    at = dt.datetime(2016, 5, 1, 9)
    events = [(i, i % 2, at + dt.timedelta(days=i), None, None) for i in range(4)]
    spark.createDataFrame(events, SCHEMAS["device_events"]).write.parquet(str(tmp_path / "device_events.parquet"))
    add = lambda rows: (spark.createDataFrame(rows, SCHEMAS["app_events"]).coalesce(1)
                        .write.mode("append").parquet(str(tmp_path / "app_events.parquet")))
    add([(0, 5, 1, 1), (1, 5, 1, 0), (9, 5, 1, 0)])
    first = incremental.device_app_counts_merge(spark, str(tmp_path)).select("device_id", "app_id", "n").collect()
    assert sorted(map(tuple, first)) == [(0, 5, 1), (1, 5, 1)]
    add([(2, 5, 1, 1), (0, 5, 1, 1)])
    second = incremental.device_app_counts_merge(spark, str(tmp_path)).drop("weight").collect()
    assert sorted(map(tuple, second)) == [(0, 5, 3, dt.date(2016, 5, 3)), (1, 5, 1, dt.date(2016, 5, 2))]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_feature_updates_end_at_the_full_feature_matrix(spark, data_root, scale):
    from eventlearn.plans import features

    data_dir = os.path.join(data_root, scale)
    expected = features.device_feature_matrix(spark, data_dir).toPandas()
    assert_same_rows(incremental.incremental_feature_update(spark, data_dir), expected)
    # every day is committed; a rerun reapplies nothing and changes nothing
    assert_same_rows(incremental.incremental_feature_update(spark, data_dir), expected)
