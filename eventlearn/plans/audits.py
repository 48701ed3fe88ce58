"""Data-quality audits of the raw inputs: orphans, copies, conflicts, gaps, lateness.

Each audit answers one question a data team asks before trusting a feature
table, and each reads only the columns it needs so scans stay pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators.ordering import prefix_max
from eventlearn.plans.dictionaries import phone_first_rows
from eventlearn.plans.usage import event_devices
from eventlearn.session import fresh_work_path
from eventlearn.sources.tables import RAW_TABLES, Tables

_OWNER_SQL = "(SELECT DISTINCT event_id, device_id FROM device_events)"


def orphan_usage_rows(t: Tables) -> DataFrame:
    """Usage rows whose report is missing from the events table."""
    return t.app_events.join(t.events.select("event_id"), "event_id", "left_anti")


def orphan_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: usage rows and distinct reports missing from the events table.

    The orphan rows themselves are written to a quarantine table for review.
    """
    t = Tables(spark, data_dir)
    orphans = orphan_usage_rows(t)
    orphans.write.parquet(fresh_work_path(spark, "quarantine", "orphan_app_events"))
    per = orphans.groupBy("app_id").agg(F.count(F.lit(1)).alias("orphan_rows"),
                                        F.countDistinct("event_id").alias("orphan_events"))
    return per.select("app_id", F.col("orphan_rows").cast("bigint"), F.col("orphan_events").cast("bigint"))


ORPHAN_APP_EVENTS_SQL = """
SELECT app_id, COUNT(*)::BIGINT AS orphan_rows, COUNT(DISTINCT event_id)::BIGINT AS orphan_events
FROM app_events WHERE event_id NOT IN (SELECT event_id FROM device_events)
GROUP BY app_id
"""


def orphan_event_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting devices in neither split, with their reports and whether a phone row exists."""
    t = Tables(spark, data_dir)
    known = t.train.select("device_id").unionByName(t.test.select("device_id"))
    devs = (t.events.select("device_id", "event_id").join(known, "device_id", "left_anti")
            .groupBy("device_id").agg(F.countDistinct("event_id").alias("events")))
    phones = t.phone.select("device_id").distinct().withColumn("has_phone", F.lit(True))
    return devs.join(phones, "device_id", "left").select(
        "device_id", F.col("events").cast("bigint"), F.coalesce("has_phone", F.lit(False)).alias("has_phone"))


ORPHAN_EVENT_DEVICES_SQL = """
SELECT device_id, COUNT(DISTINCT event_id)::BIGINT AS events,
       device_id IN (SELECT device_id FROM phone_brand_device_model) AS has_phone
FROM device_events
WHERE device_id NOT IN (SELECT device_id FROM gender_age_train)
  AND device_id NOT IN (SELECT device_id FROM gender_age_test)
GROUP BY device_id
"""


def phone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose phone rows disagree, with the row the feature job keeps."""
    t = Tables(spark, data_dir)
    phone = t.get("phone_brand_device_model", with_position=True)
    per = phone.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("phone_brand", "device_model")).alias("variants_nonnull"),
        F.size(F.collect_set(F.struct(F.coalesce("phone_brand", F.lit("\u0000null")),
                                      F.coalesce("device_model", F.lit("\u0000null"))))).alias("variants"))
    first = phone_first_rows(phone)
    out = per.where(F.col("variants") > 1).join(first, "device_id")
    return out.select("device_id", F.col("rows").cast("bigint"), F.col("variants").cast("bigint"),
                      F.col("phone_brand").alias("kept_brand"), F.col("device_model").alias("kept_model"))


PHONE_CONFLICTS_SQL = """
WITH pos AS (SELECT *, row_number() OVER () - 1 AS position FROM phone_brand_device_model),
per AS (SELECT device_id, COUNT(*) AS rows,
               COUNT(DISTINCT coalesce(phone_brand, chr(0) || 'null') || chr(1) ||
                              coalesce(device_model, chr(0) || 'null')) AS variants
        FROM pos GROUP BY device_id),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY position) AS k FROM pos)
          WHERE k = 1)
SELECT per.device_id, per.rows::BIGINT AS rows, per.variants::BIGINT AS variants,
       first.phone_brand AS kept_brand, first.device_model AS kept_model
FROM per JOIN first USING (device_id) WHERE per.variants > 1
"""


def duplicate_app_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows sent more than once, with how many copies arrived."""
    t = Tables(spark, data_dir)
    groups = t.app_events.groupBy("event_id", "app_id", "is_installed", "is_active").agg(
        F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("event_id", "app_id", "is_installed", "is_active",
                                                    F.col("copies").cast("bigint"))


DUPLICATE_APP_EVENT_ROWS_SQL = """
SELECT event_id, app_id, is_installed, is_active, COUNT(*)::BIGINT AS copies
FROM app_events GROUP BY ALL HAVING COUNT(*) > 1
"""


def devices_without_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: devices lacking a phone row, any report, any usage, or both phone and usage."""
    t = Tables(spark, data_dir)
    splits = t.train.select("device_id", F.lit("train").alias("split")).unionByName(
        t.test.select("device_id", F.lit("test").alias("split")))
    phone = t.phone.select("device_id").distinct().withColumn("p", F.lit(1))
    evs = t.events.select("device_id").distinct().withColumn("e", F.lit(1))
    apps = (t.app_events.select("event_id").distinct().join(event_devices(t.events), "event_id")
            .select("device_id").distinct().withColumn("a", F.lit(1)))
    j = splits.join(phone, "device_id", "left").join(evs, "device_id", "left").join(apps, "device_id", "left")
    per = j.groupBy("split").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum(F.when(F.col("p").isNull(), 1).otherwise(0)).alias("no_phone"),
        F.sum(F.when(F.col("e").isNull(), 1).otherwise(0)).alias("no_events"),
        F.sum(F.when(F.col("a").isNull(), 1).otherwise(0)).alias("no_apps"),
        F.sum(F.when(F.col("p").isNull() & F.col("a").isNull(), 1).otherwise(0)).alias("empty"))
    return per.select("split", *[F.col(c).cast("bigint") for c in
                                 ["devices", "no_phone", "no_events", "no_apps", "empty"]])


DEVICES_WITHOUT_FEATURES_SQL = f"""
WITH s AS (SELECT device_id, 'train' AS split FROM gender_age_train UNION ALL
           SELECT device_id, 'test' FROM gender_age_test),
ap AS (SELECT DISTINCT e.device_id FROM app_events a JOIN {_OWNER_SQL} e USING (event_id)),
f AS (SELECT s.split, s.device_id IN (SELECT device_id FROM phone_brand_device_model) AS p,
             s.device_id IN (SELECT device_id FROM device_events) AS e,
             s.device_id IN (SELECT device_id FROM ap) AS a FROM s)
SELECT split, COUNT(*)::BIGINT AS devices, SUM(CASE WHEN NOT p THEN 1 ELSE 0 END)::BIGINT AS no_phone,
       SUM(CASE WHEN NOT e THEN 1 ELSE 0 END)::BIGINT AS no_events,
       SUM(CASE WHEN NOT a THEN 1 ELSE 0 END)::BIGINT AS no_apps,
       SUM(CASE WHEN NOT p AND NOT a THEN 1 ELSE 0 END)::BIGINT AS empty
FROM f GROUP BY split
"""


def raw_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null keys, repeated keys and exact copies of each raw input.

    Every table is read with its declared schema first, so a missing or
    mistyped column fails the job; rows with a null key go to a quarantine table.
    """
    t = Tables(spark, data_dir)
    frames = []
    quarantine = fresh_work_path(spark, "quarantine", "null_keys")
    for name in RAW_TABLES:
        df = t.get(name)
        key = df.columns[0]
        df.where(F.col(key).isNull()).write.parquet(f"{quarantine}/{name}")
        keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        distinct_rows = df.distinct().count()
        is_null = F.col(key).isNull()
        stats = keys.agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("null_key"),
            # a key value (a null included) on several rows counts all those rows
            F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_key"))
        frames.append(stats.select(
            F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("null_key", F.lit(0)).cast("bigint").alias("null_key"),
            F.coalesce("repeated_key", F.lit(0)).cast("bigint").alias("repeated_key"),
            (F.coalesce("rows", F.lit(0)) - F.lit(distinct_rows)).cast("bigint").alias("copies")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _validation_sql(name: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS rows,
  SUM(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_key,
  (SELECT coalesce(SUM(n), 0) FROM (SELECT {key}, COUNT(*) AS n FROM {name} GROUP BY {key}) WHERE n > 1)::BIGINT
    AS repeated_key,
  (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT AS copies
FROM {name}"""


RAW_INPUT_VALIDATION_SQL = "\nUNION ALL\n".join(
    _validation_sql(n, k) for n, k in [
        ("gender_age_train", "device_id"), ("gender_age_test", "device_id"), ("sample_submission", "device_id"),
        ("phone_brand_device_model", "device_id"), ("device_events", "event_id"), ("app_events", "event_id"),
        ("app_labels", "app_id"), ("label_categories", "label_id")])


def late_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports stamped at least an hour before a report that arrived earlier (smaller id)."""
    t = Tables(spark, data_dir)
    ev = t.events.select("event_id", "device_id", "timestamp").distinct()
    scanned = prefix_max(ev.withColumn("_ts", F.unix_timestamp(F.col("timestamp").cast("timestamp"))),
                         ["event_id"], "_ts", "_prior")
    lag = F.col("_prior") - F.col("_ts")
    return scanned.where(lag >= 3600).select("event_id", "device_id", "timestamp", lag.cast("bigint").alias(
        "lag_seconds"))


LATE_EVENT_ROWS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, device_id, "timestamp" FROM device_events),
s AS (SELECT *, MAX("timestamp") OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM ev)
SELECT event_id, device_id, "timestamp", (epoch(prior) - epoch("timestamp"))::BIGINT AS lag_seconds
FROM s WHERE epoch(prior) - epoch("timestamp") >= 3600
"""


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of report ids missing between consecutive ids, with usage rows pointing into them.

    Report ids and the ids of orphan usage rows are scanned together in id
    order; a report id's predecessor closes a gap, and an orphan id falls in
    the gap opened by the largest report id before it.
    """
    t = Tables(spark, data_dir)
    reports = t.events.select("event_id").distinct().select(
        "event_id", F.lit(0).alias("kind"), F.col("event_id").alias("_report"), F.lit(0).cast("bigint").alias("n"))
    orphans = orphan_usage_rows(t).groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).select(
        "event_id", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("_report"), "n")
    scanned = prefix_max(reports.unionByName(orphans), ["event_id", "kind"], "_report", "prev")
    gaps = scanned.where((F.col("kind") == 0) & (F.col("event_id") > F.col("prev") + 1)).select(
        F.col("prev").alias("a"), F.col("event_id").alias("b"))
    inside = scanned.where((F.col("kind") == 1) & F.col("prev").isNotNull()).groupBy(
        F.col("prev").alias("a")).agg(F.sum("n").alias("app_rows"))
    out = gaps.join(inside, "a", "left")
    return out.select((F.col("a") + 1).alias("first_missing"), (F.col("b") - 1).alias("last_missing"),
                      (F.col("b") - F.col("a") - 1).alias("missing"),
                      F.coalesce("app_rows", F.lit(0)).cast("bigint").alias("app_rows"))


EVENT_ID_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT event_id FROM device_events),
g AS (SELECT lag(event_id) OVER (ORDER BY event_id) AS a, event_id AS b FROM ids)
SELECT (a + 1)::BIGINT AS first_missing, (b - 1)::BIGINT AS last_missing, (b - a - 1)::BIGINT AS missing,
       (SELECT COUNT(*) FROM app_events x WHERE x.event_id BETWEEN g.a + 1 AND g.b - 1)::BIGINT AS app_rows
FROM g WHERE b > a + 1
"""


def events_per_device_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of distinct reports per device.

    Devices are reduced to a histogram of their report counts (one row per
    distinct count), whose running total locates each rank exactly.
    """
    t = Tables(spark, data_dir)
    per = t.events.select("device_id", "event_id").distinct().groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"))
    hist = per.groupBy("events").agg(F.count(F.lit(1)).alias("devices"))
    from pyspark.sql import Window

    # one row per distinct count value: bounded by the largest count, not by the devices
    cum = hist.withColumn("cum", F.sum("devices").over(
        Window.orderBy("events").rowsBetween(Window.unboundedPreceding, 0)))
    n = F.sum("devices").over(Window.partitionBy())
    cum = cum.withColumn("n", n)
    ps = F.array(*[F.lit(p) for p in (0.5, 0.9, 0.99, 0.999, 1.0)])
    withp = cum.select("*", F.explode(ps).alias("p"))
    k = F.ceil(F.col("p") * F.col("n"))
    hit = withp.where(F.col("cum") >= k).groupBy("p").agg(F.min("events").alias("events"), F.max("n").alias("devices"))
    return hit.select("p", F.col("events").cast("bigint"), F.col("devices").cast("bigint"))


EVENTS_PER_DEVICE_QUANTILES_SQL = """
WITH per AS (SELECT device_id, COUNT(DISTINCT event_id) AS events FROM device_events GROUP BY device_id),
r AS (SELECT events, row_number() OVER (ORDER BY events) AS k, COUNT(*) OVER () AS n FROM per),
p AS (SELECT unnest([0.5, 0.9, 0.99, 0.999, 1.0]) AS p)
SELECT p.p, r.events::BIGINT AS events, r.n::BIGINT AS devices
FROM p JOIN r ON r.k = ceil(p.p * r.n)
"""
