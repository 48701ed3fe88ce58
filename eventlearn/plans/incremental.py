"""Keep stored tables current as usage arrives: device-by-app counts and device features.

Usage files that haven't been seen are counted once, per report day, device and app.  These counts are a load:
they are written next to the stored table, and the files are noted as seen in the same step.  Then each day of
the load is merged into the table, oldest first.  Days and files are batches of a ``KeyedTable``, so a run that
stops half way goes on where it stopped, and nothing is applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.scalar import log_count
from eventlearn.session import input_files, input_fingerprint, stable_key, work_path
from eventlearn.sources.keyed_table import KeyedTable
from eventlearn.sources.tables import Tables, read_files, table_path

KEY = ["device_id", "app_id"]
COUNTS = "device_id BIGINT, app_id BIGINT, n BIGINT, last_day DATE"
FEATURES = "split STRING, device_id BIGINT, row_id BIGINT, label INT, indices ARRAY<INT>, values ARRAY<DOUBLE>"
UNDATED = "undated"
# part of every stored table's place: a change of layout starts new tables
STORE_LAYOUT = 3


def daily_device_app_counts(app_events: DataFrame, events: DataFrame) -> DataFrame:
    """(day, device_id, app_id, n): matched usage rows per report day, copies of a row included."""
    dated = events.select("event_id", "device_id", F.to_date("timestamp").alias("day")).dropDuplicates(["event_id"])
    owned = app_events.select("event_id", "app_id").join(dated, "event_id")
    return owned.groupBy("day", *KEY).agg(F.count(F.lit(1)).alias("n"))


def add_counts(rows: DataFrame) -> DataFrame:
    """Old and new counts added up by device and app, with the latest day."""
    return rows.groupBy(*KEY).agg(F.sum("n").alias("n"), F.max("last_day").alias("last_day"))


def _tag(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(UNDATED))


def _in_order(tags: DataFrame) -> list[str]:
    """The distinct ``tag`` values, one per calendar day in the data; rows without a day come first."""
    return sorted((r["tag"] for r in tags.select("tag").distinct().collect()), key=lambda t: (t != UNDATED, t))


def stage_load(table: KeyedTable, daily: DataFrame, notes: list[str]) -> None:
    """Write daily counts next to ``table`` to be merged; ``notes`` name what they were counted from."""
    name = uuid.uuid4().hex
    daily.withColumn("tag", _tag(F.col("day"))).write.partitionBy("tag").parquet(f"{table.path}/loads/{name}")
    table.update(f"load {name}", notes=notes)


def open_loads(table: KeyedTable) -> list[str]:
    """Loads that are written but not merged to the end."""
    batches = table.batches()
    return [b for b in batches if b.startswith("load ") and b.count(" ") == 1 and f"{b} done" not in set(batches)]


def load_days(table: KeyedTable, load: str) -> dict[str, DataFrame]:
    """The counts of a load by day, oldest first."""
    schema = "day DATE, device_id BIGINT, app_id BIGINT, n BIGINT, tag STRING"
    counts = table.spark.read.schema(schema).parquet(f"{table.path}/loads/{load.split()[1]}")
    return {tag: counts.where(F.col("tag") == tag).withColumnRenamed("day", "last_day") for tag in _in_order(counts)}


def merge_loads(table: KeyedTable) -> None:
    """Merge all days of all open loads into ``table``."""
    for load in open_loads(table):
        for tag, counts in load_days(table, load).items():
            table.update(f"{load} {tag}", counts, add_counts)
        table.update(f"{load} done")


def merge_new_usage(spark: SparkSession, data_dir: str, table: KeyedTable) -> None:
    """Merge the usage of all files that have arrived since the last run.

    Usage rows whose report isn't known when their file is read are dropped.
    """
    files = input_files(spark, table_path(data_dir, "app_events"))
    new = [name for name in files if name not in set(table.batches())]
    if new:
        usage = read_files(spark, "app_events", [files[name] for name in new])
        stage_load(table, daily_device_app_counts(usage, Tables(spark, data_dir).events), new)
    merge_loads(table)


def device_app_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-by-app counts built by merging each day's new usage into a stored table."""
    place = work_path(spark, "merged_counts", f"v{STORE_LAYOUT}", stable_key(table_path(data_dir, "app_events")))
    table = KeyedTable(spark, place, COUNTS, ["device_id"])
    merge_new_usage(spark, data_dir, table)
    return table.rows().select(*KEY, "n", log_count("n").alias("weight"), "last_day")


DEVICE_APP_COUNTS_MERGE_SQL = """
SELECT e.device_id, a.app_id, COUNT(*)::BIGINT AS n, log2(1 + COUNT(*)) AS weight,
       MAX(CAST(e.timestamp AS DATE)) AS last_day
FROM app_events a
JOIN (SELECT DISTINCT ON (event_id) event_id, device_id, timestamp FROM device_events) e USING (event_id)
GROUP BY e.device_id, a.app_id
"""


# ---- the stored feature table -------------------------------------------------


INPUTS = ("gender_age_train", "gender_age_test", "phone_brand_device_model", "device_events", "app_events",
          "app_labels")


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per device of a split: the new one if there is one."""
    rest = F.struct("row_id", "label", "indices", "values")
    return rows.groupBy("split", "device_id").agg(F.max_by(rest, "_new").alias("x")).select("split", "device_id", "x.*")


def incremental_feature_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored per-device feature table kept current day by day, replacing only changed devices.

    Dictionaries and layout are those of the full feature job, so changed inputs start a new table.  It starts
    with each device's brand and model entries.  For each report day, oldest first (undated reports first of
    all), the devices that reported that day get their app and label entries rebuilt from the usage counts of
    all days so far, and their rows are replaced; buckets without such a device aren't rewritten.
    """
    from eventlearn.plans.dictionaries import phone_first_rows
    from eventlearn.plans.features import (FeatureBlocks, bag_block, fit_dictionaries, one_hot_block,
                                           split_devices, stack_blocks)
    from eventlearn.plans.usage import count_device_labels

    t = Tables(spark, data_dir)
    store = work_path(spark, "feature_updates", f"v{STORE_LAYOUT}", input_fingerprint(
        spark, *[table_path(data_dir, name) for name in INPUTS]))
    counts = KeyedTable(spark, f"{store}/counts", COUNTS, ["device_id"])
    table = KeyedTable(spark, f"{store}/rows", FEATURES, ["device_id"])
    if not counts.batches():
        stage_load(counts, daily_device_app_counts(t.app_events, t.events), [])
    load = counts.batches()[0]
    counted = load_days(counts, load)

    dicts = fit_dictionaries(t)
    devices = split_devices(t)
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))

    def encoded(devs: DataFrame, apps: DataFrame) -> DataFrame:
        labels = count_device_labels(apps, t.app_labels)
        return stack_blocks(devs, FeatureBlocks(
            one_hot_block(devs, first, "phone_brand", dicts.brand), one_hot_block(devs, first, "device_model", dicts.model),
            bag_block(devs, apps, "app_id", dicts.app), bag_block(devs, labels, "label_id", dicts.label)), dicts)

    weighed = lambda rows: rows.select(*KEY, log_count("n").alias("weight"))
    applied = set(table.batches())
    if "start" not in applied:
        table.update("start", encoded(devices, weighed(spark.createDataFrame([], COUNTS))), newest_rows)
    reports = (t.events.dropDuplicates(["event_id"])
               .select("device_id", _tag(F.to_date("timestamp")).alias("tag")).distinct())
    for tag in _in_order(reports):
        if tag in counted:
            counts.update(f"{load} {tag}", counted[tag], add_counts)
        if tag not in applied:
            changed = reports.where(F.col("tag") == tag).select("device_id")
            apps = counts.rows().join(changed, "device_id", "left_semi")
            table.update(tag, encoded(devices.join(changed, "device_id", "left_semi"), weighed(apps)), newest_rows)
    return table.rows()
