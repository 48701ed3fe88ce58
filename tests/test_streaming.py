"""Streaming jobs: final tables equal DuckDB's answer, and runs resume without double counting."""

import datetime as dt
import os
import tempfile
import warnings

import pandas as pd
import pytest
from pyspark.sql import types as T

from eventlearn.session import path_exists
from eventlearn.sources.tables import SCHEMAS
from eventlearn.streaming import clean_reports, jobs
from oracle import assert_same_rows, duckdb_frame

CASES = [
    (jobs.stream_event_dedup, jobs.STREAM_EVENT_DEDUP_SQL),
    (jobs.stream_app_event_dedup, jobs.STREAM_APP_EVENT_DEDUP_SQL),
    (jobs.stream_app_usage_totals, jobs.STREAM_APP_USAGE_TOTALS_SQL),
    (jobs.stream_device_app_counts, jobs.STREAM_DEVICE_APP_COUNTS_SQL),
    (jobs.stream_device_first_seen, jobs.STREAM_DEVICE_FIRST_SEEN_SQL),
    (jobs.stream_hourly_device_events, jobs.STREAM_HOURLY_DEVICE_EVENTS_SQL),
    (jobs.stream_device_sessions, jobs.STREAM_DEVICE_SESSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duckdb_frame(sql, data_dir))


T0 = dt.datetime(2016, 5, 1, 8, 0)

# Small made-up reports: a re-sent copy, a gap of exactly 30 minutes (new
# session), a gap just under it (same session), a report two hours late and a
# second device.
FIRST_PART = [
    (1, 10, T0, 1.0, 2.0),
    (2, 10, T0 + dt.timedelta(minutes=30), 1.0, 2.0),
    (3, 10, T0 + dt.timedelta(minutes=59, seconds=59), 1.0, 2.0),
    (1, 10, T0, 1.0, 2.0),
    (4, 20, T0 + dt.timedelta(hours=3), None, None),
]
SECOND_PART = [
    (5, 10, T0 - dt.timedelta(hours=2), 1.0, 2.0),
    (3, 10, T0 + dt.timedelta(minutes=59, seconds=59), 1.0, 2.0),
    (6, 20, T0 + dt.timedelta(hours=3, minutes=10), 0.0, 0.0),
]


def _write_part(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["device_events"]).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "device_events.parquet"))


def _expected(rows, sql):
    import duckdb

    frame = pd.DataFrame(rows, columns=SCHEMAS["device_events"].fieldNames())
    con = duckdb.connect()
    con.register("device_events", frame)
    return con.execute(sql).df()


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_event_dedup, jobs.STREAM_EVENT_DEDUP_SQL),
    (jobs.stream_hourly_device_events, jobs.STREAM_HOURLY_DEVICE_EVENTS_SQL),
    (jobs.stream_device_sessions, jobs.STREAM_DEVICE_SESSIONS_SQL),
], ids=["dedup", "hourly", "sessions"])
def test_resume_after_stop_counts_each_report_once(spark, job, sql):
    folder = tempfile.mkdtemp(prefix="eventlearn-stream-test-")
    _write_part(spark, folder, FIRST_PART)
    first = job(spark, folder)
    assert_same_rows(first, _expected(FIRST_PART, sql))
    # new files arrive; the next run takes only them, from the saved offsets
    _write_part(spark, folder, SECOND_PART)
    assert_same_rows(job(spark, folder), _expected(FIRST_PART + SECOND_PART, sql))
    # a run with nothing new changes nothing
    assert_same_rows(job(spark, folder), _expected(FIRST_PART + SECOND_PART, sql))


def test_late_copies_are_ignored_and_late_reports_kept_and_reported(spark):
    folder = tempfile.mkdtemp(prefix="eventlearn-stream-test-")
    days = lambda n: T0 + dt.timedelta(days=n)
    # made-up reports, one file and run each: on time, five days on, then a copy and a report of the first day
    parts = [[(1, 10, T0, 1.0, 2.0), (2, 10, T0, 1.0, 2.0), (8, 10, None, None, None)], [(3, 10, days(5), 1.0, 2.0)],
             [(1, 10, T0, 1.0, 2.0), (3, 10, days(5), 1.0, 2.0)], [(4, 10, T0, 1.0, 2.0), (5, 10, days(4), 1.0, 2.0)]]
    hour = dt.timedelta(hours=1)
    counts = [{T0: 2}, {T0: 2, days(5): 1}, {T0: 2, days(5): 1}, {T0: 3, days(4): 1, days(5): 1}]
    for part, expected in zip(parts, counts):
        _write_part(spark, folder, part)
        with warnings.catch_warnings(record=True) as caught:
            warnings.simplefilter("always")
            got = jobs.stream_hourly_device_events(spark, folder).collect()
        assert {tuple(r) for r in got} == {(10, t, t + hour, n) for t, n in expected.items()}
        assert any(w.category is clean_reports.LateReportsWarning for w in caught) == (part is parts[3])
    with pytest.warns(clean_reports.LateReportsWarning, match="^1 reports"):  # again on a run without new files
        jobs.stream_hourly_device_events(spark, folder)
    # the first day's hour was finished, and appended once
    home = jobs.job_folder(spark, "hourly_device_events", jobs.table_path(folder, "device_events"))
    assert [tuple(r) for r in spark.read.parquet(f"{home}/windows").drop("batch").collect()] == [(10, T0, T0 + hour, 2)]


def test_sessions_split_at_exact_gap(spark):
    schema = T.StructType(SCHEMAS["device_events"].fields)
    events = spark.createDataFrame(FIRST_PART[:3], schema)
    got = sorted(tuple(r) for r in jobs.sessions(events).collect())
    assert got == [
        (10, T0, T0 + dt.timedelta(minutes=30), 1),
        (10, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=89, seconds=59), 2),
    ]


def test_late_event_audit_matches_row_by_row_scan(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = jobs.stream_late_event_audit(spark, data_dir).toPandas()
    frame = duckdb_frame("SELECT timestamp FROM device_events", data_dir)
    newest = None
    late = {}
    reports = {}
    for ts in frame["timestamp"]:
        if pd.isna(ts):
            hour = None
        else:
            hour = pd.Timestamp(ts).floor("h")
        reports[hour] = reports.get(hour, 0) + 1
        is_late = (newest is not None and not pd.isna(ts) and ts < newest - pd.Timedelta(minutes=60))
        late[hour] = late.get(hour, 0) + int(is_late)
        if not pd.isna(ts) and (newest is None or ts > newest):
            newest = ts
    want = {(None if h is None else h): (reports[h], late[h]) for h in reports}
    have = {(None if pd.isna(r.hour) else pd.Timestamp(r.hour)): (r.reports, r.late_reports)
            for r in got.itertuples()}
    assert have == want


def test_usage_rows_that_come_again_later_count_once(spark):
    folder = tempfile.mkdtemp(prefix="usage-", dir=tempfile.gettempdir())
    columns = "event_id long, app_id long, is_installed int, is_active int"
    parts = [[(1, 7, 1, 0), (1, 7, 1, 0), (5, 7, 1, 1)], [(5, 7, 1, 1), (1, 7, 1, 1), (9, 8, 1, 0)], [(1, 7, 1, 0)]]
    for rows in parts:
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{folder}/app_events.parquet")
        kept = jobs.stream_app_event_dedup(spark, folder)
        totals = jobs.stream_app_usage_totals(spark, folder)
    assert sorted(map(tuple, kept.collect())) == sorted({row for rows in parts for row in rows})
    assert sorted(map(tuple, totals.collect())) == [(7, 6, 3, 2), (8, 1, 0, 1)]
    # distinct rows are stored, not held in the memory of the executors
    home = jobs.job_folder(spark, "app_event_dedup", f"{folder}/app_events.parquet")
    assert path_exists(spark, f"{home}/rows/batch=2") and not path_exists(spark, f"{home}/rows_checkpoint/state")
