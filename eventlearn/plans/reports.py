"""Usage analytics over devices, apps, labels and groups.

All reports aggregate with built-in functions so partial aggregation runs
before every shuffle; device counts per app are taken over distinct
(device, app) pairs, which is one shuffle of pairs, never a per-app list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.operators.ordering import dense_codes
from eventlearn.plans.dictionaries import phone_first_rows
from eventlearn.plans.usage import attach_event_owner, event_devices
from eventlearn.sources.tables import Tables

_OWNER_SQL = "(SELECT DISTINCT event_id, device_id FROM device_events)"


def device_apps(t: Tables) -> DataFrame:
    """Distinct (device_id, app_id) pairs reached through reports."""
    owned = attach_event_owner(t.app_events.select("event_id", "app_id"), t.events, "inner")
    return owned.select("device_id", "app_id").distinct()


def app_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps ranked by distinct reporting devices, with usage and activity rows."""
    t = Tables(spark, data_dir)
    usage = t.app_events.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("is_active") == 1, 1).otherwise(0)).alias("active_rows"))
    reach = device_apps(t).groupBy("app_id").agg(F.count(F.lit(1)).alias("devices"))
    joined = usage.join(reach, "app_id", "left").withColumn("devices", F.coalesce("devices", F.lit(0)))
    # dense rank = code of -devices among the distinct device counts, numbered without a global window
    ranks = dense_codes(joined.select((-F.col("devices")).alias("neg_devices")), "neg_devices", "rank0")
    ranked = joined.join(ranks, joined["devices"] == -ranks["neg_devices"])
    return ranked.select("app_id", F.col("devices").cast("bigint"), F.col("rows").cast("bigint"),
                         F.col("active_rows").cast("bigint"), (F.col("rank0") + 1).cast("int").alias("rank"))


APP_POPULARITY_SQL = f"""
WITH u AS (SELECT app_id, COUNT(*) AS rows, SUM(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS active_rows
           FROM app_events GROUP BY app_id),
r AS (SELECT a.app_id, COUNT(DISTINCT e.device_id) AS devices
      FROM app_events a JOIN {_OWNER_SQL} e USING (event_id) GROUP BY a.app_id)
SELECT u.app_id, coalesce(r.devices, 0)::BIGINT AS devices, u.rows::BIGINT AS rows,
       u.active_rows::BIGINT AS active_rows,
       (dense_rank() OVER (ORDER BY coalesce(r.devices, 0) DESC))::INTEGER AS rank
FROM u LEFT JOIN r USING (app_id)
"""


def active_share_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of an app's distinct listings in which it was in use, and its device reach."""
    t = Tables(spark, data_dir)
    listings = t.app_events.groupBy("event_id", "app_id").agg(F.max("is_active").alias("active"))
    owned = attach_event_owner(listings, t.events)
    per_app = owned.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.when(F.col("active") == 1, 1).otherwise(0)).alias("active"),
        F.countDistinct("device_id").alias("devices"))
    return per_app.select("app_id", F.col("pairs").cast("bigint"), F.col("active").cast("bigint"),
                          (F.col("active") / F.col("pairs")).alias("active_share"),
                          F.col("devices").cast("bigint"))


ACTIVE_SHARE_PER_APP_SQL = f"""
WITH l AS (SELECT event_id, app_id, MAX(is_active) AS active FROM app_events GROUP BY event_id, app_id)
SELECT l.app_id, COUNT(*)::BIGINT AS pairs, SUM(CASE WHEN active = 1 THEN 1 ELSE 0 END)::BIGINT AS active,
       SUM(CASE WHEN active = 1 THEN 1 ELSE 0 END) / COUNT(*) AS active_share,
       COUNT(DISTINCT e.device_id)::BIGINT AS devices
FROM l LEFT JOIN {_OWNER_SQL} e USING (event_id)
GROUP BY l.app_id
"""


def unlabelled_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used apps without any category label, with rows and reporting devices."""
    t = Tables(spark, data_dir)
    unl = t.app_events.join(t.app_labels.select("app_id"), "app_id", "left_anti")
    rows = unl.groupBy("app_id").agg(F.count(F.lit(1)).alias("rows"))
    devs = attach_event_owner(unl.select("event_id", "app_id"), t.events, "inner").groupBy("app_id").agg(
        F.countDistinct("device_id").alias("devices"))
    return rows.join(devs, "app_id", "left").select(
        "app_id", F.col("rows").cast("bigint"), F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))


UNLABELLED_APPS_SQL = f"""
SELECT a.app_id, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT e.device_id)::BIGINT AS devices
FROM app_events a LEFT JOIN {_OWNER_SQL} e USING (event_id)
WHERE a.app_id NOT IN (SELECT app_id FROM app_labels)
GROUP BY a.app_id
"""


def top_apps_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten apps used by most training devices of each group."""
    t = Tables(spark, data_dir)
    pairs = device_apps(t).join(t.train.select("device_id", "group"), "device_id")
    per = pairs.groupBy("group", "app_id").agg(F.count(F.lit(1)).alias("devices"))
    sizes = t.train.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    ranked = per.withColumn("rank", F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("devices"), "app_id")))
    top = ranked.where(F.col("rank") <= 10).join(sizes, "group")
    return top.select("group", F.col("rank").cast("int"), "app_id", F.col("devices").cast("bigint"),
                      (F.col("devices") / F.col("n")).alias("share"))


TOP_APPS_PER_GROUP_SQL = f"""
WITH p AS (SELECT DISTINCT e.device_id, a.app_id FROM app_events a JOIN {_OWNER_SQL} e USING (event_id)),
g AS (SELECT t."group", p.app_id, COUNT(*) AS devices FROM p JOIN gender_age_train t USING (device_id)
      GROUP BY t."group", p.app_id),
n AS (SELECT "group", COUNT(*) AS n FROM gender_age_train GROUP BY "group"),
r AS (SELECT *, row_number() OVER (PARTITION BY "group" ORDER BY devices DESC, app_id) AS rank FROM g)
SELECT r."group", r.rank::INTEGER AS rank, r.app_id, r.devices::BIGINT AS devices, r.devices / n.n AS share
FROM r JOIN n USING ("group") WHERE r.rank <= 10
"""


def group_app_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often a group uses an app than all training devices (at least 5 devices)."""
    t = Tables(spark, data_dir)
    train = t.train.select("device_id", "group")
    pairs = device_apps(t).join(train, "device_id")
    u_ga = pairs.groupBy("group", "app_id").agg(F.count(F.lit(1)).alias("devices"))
    u_a = pairs.groupBy("app_id").agg(F.count(F.lit(1)).alias("u_a"))
    n_g = train.groupBy("group").agg(F.count(F.lit(1)).alias("n_g"))
    n_all = F.sum("n_g").over(Window.partitionBy())
    n_g = n_g.withColumn("n_all", n_all)  # one row per group
    out = u_ga.where(F.col("devices") >= 5).join(u_a, "app_id").join(n_g, "group")
    return out.select("group", "app_id", F.col("devices").cast("bigint"),
                      ((F.col("devices") / F.col("n_g")) / (F.col("u_a") / F.col("n_all"))).alias("lift"))


GROUP_APP_LIFT_SQL = f"""
WITH p AS (SELECT DISTINCT e.device_id, a.app_id FROM app_events a JOIN {_OWNER_SQL} e USING (event_id)),
tp AS (SELECT t."group", p.app_id, p.device_id FROM p JOIN gender_age_train t USING (device_id)),
uga AS (SELECT "group", app_id, COUNT(*) AS devices FROM tp GROUP BY "group", app_id),
ua AS (SELECT app_id, COUNT(*) AS u FROM tp GROUP BY app_id),
ng AS (SELECT "group", COUNT(*) AS n FROM gender_age_train GROUP BY "group"),
nn AS (SELECT COUNT(*) AS n FROM gender_age_train)
SELECT uga."group", uga.app_id, uga.devices::BIGINT AS devices,
       (uga.devices / ng.n) / (ua.u / (SELECT n FROM nn)) AS lift
FROM uga JOIN ua USING (app_id) JOIN ng USING ("group") WHERE uga.devices >= 5
"""


def brand_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each brand's training devices over the groups."""
    t = Tables(spark, data_dir)
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    joined = t.train.select("device_id", "group").join(
        first.where(F.col("phone_brand").isNotNull()).select("device_id", "phone_brand"), "device_id")
    per = joined.groupBy("phone_brand", "group").agg(F.count(F.lit(1)).alias("devices"))
    total = F.sum("devices").over(Window.partitionBy("phone_brand"))
    return per.select("phone_brand", "group", F.col("devices").cast("bigint"),
                      (F.col("devices") / total).alias("share"))


_PHONE_FIRST_SQL = """phone_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY position) AS k
                 FROM (SELECT *, row_number() OVER () - 1 AS position FROM phone_brand_device_model))
  WHERE k = 1)"""

BRAND_GROUP_SHARES_SQL = f"""
WITH {_PHONE_FIRST_SQL},
j AS (SELECT p.phone_brand, t."group", COUNT(*) AS devices FROM gender_age_train t
      JOIN phone_first p USING (device_id) WHERE p.phone_brand IS NOT NULL GROUP BY p.phone_brand, t."group")
SELECT phone_brand, "group", devices::BIGINT AS devices,
       devices / SUM(devices) OVER (PARTITION BY phone_brand) AS share FROM j
"""


def hourly_activity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each training group's reports per hour of the day, all 24 hours listed."""
    t = Tables(spark, data_dir)
    ev = t.events.select("event_id", "device_id", "timestamp").distinct()
    joined = ev.join(t.train.select("device_id", "group"), "device_id")
    per = joined.groupBy("group", F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    groups = per.select("group").distinct()
    grid = groups.select("group", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    full = grid.join(per, ["group", "hour"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    total = F.sum("events").over(Window.partitionBy("group"))
    return full.select("group", F.col("hour").cast("int"), F.col("events").cast("bigint"),
                       (F.col("events") / total).alias("share"))


HOURLY_ACTIVITY_BY_GROUP_SQL = """
WITH ev AS (SELECT DISTINCT event_id, device_id, "timestamp" FROM device_events),
per AS (SELECT t."group", hour(ev."timestamp") AS hour, COUNT(*) AS events
        FROM ev JOIN gender_age_train t USING (device_id) GROUP BY t."group", hour(ev."timestamp")),
grid AS (SELECT g."group", h.hour FROM (SELECT DISTINCT "group" FROM per) g,
         (SELECT unnest(range(0, 24)) AS hour) h),
f AS (SELECT grid."group", grid.hour, coalesce(per.events, 0) AS events FROM grid
      LEFT JOIN per ON per."group" = grid."group" AND per.hour = grid.hour)
SELECT "group", hour::INTEGER AS hour, events::BIGINT AS events,
       events / SUM(events) OVER (PARTITION BY "group") AS share FROM f
"""


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, reporting devices and usage rows per calendar day."""
    t = Tables(spark, data_dir)
    ev = t.events.select("event_id", "device_id", F.to_date("timestamp").alias("day")).distinct()
    per = ev.groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("device_id").alias("devices"))
    rows = t.app_events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).join(
        ev.select("event_id", "day"), "event_id").groupBy("day").agg(F.sum("n").alias("app_rows"))
    return per.join(rows, "day", "left").select(
        "day", F.col("events").cast("bigint"), F.col("devices").cast("bigint"),
        F.coalesce("app_rows", F.lit(0)).cast("bigint").alias("app_rows"))


DAILY_EVENT_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, device_id, CAST("timestamp" AS DATE) AS day FROM device_events),
per AS (SELECT day, COUNT(*) AS events, COUNT(DISTINCT device_id) AS devices FROM ev GROUP BY day),
ar AS (SELECT ev.day, COUNT(*) AS app_rows FROM app_events a JOIN ev USING (event_id) GROUP BY ev.day)
SELECT per.day, per.events::BIGINT AS events, per.devices::BIGINT AS devices,
       coalesce(ar.app_rows, 0)::BIGINT AS app_rows
FROM per LEFT JOIN ar USING (day)
"""


def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting device: events, first and last report, active days, apps, activity share."""
    t = Tables(spark, data_dir)
    ev = t.events.select("event_id", "device_id", "timestamp").distinct()
    per = ev.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"), F.countDistinct(F.to_date("timestamp")).alias("active_days"))
    rows = t.app_events.select("event_id", "app_id", "is_active").join(event_devices(t.events), "event_id")
    apps = rows.groupBy("device_id").agg(
        F.countDistinct("app_id").alias("apps"),
        F.avg(F.when(F.col("is_active") == 1, 1.0).otherwise(0.0)).alias("active_share"))
    out = per.join(apps, "device_id", "left")
    return out.select("device_id", F.col("events").cast("bigint"), "first_seen", "last_seen",
                      F.col("active_days").cast("int"), F.coalesce("apps", F.lit(0)).cast("bigint").alias("apps"),
                      "active_share")


DEVICE_ACTIVITY_SUMMARY_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, device_id, "timestamp" FROM device_events),
per AS (SELECT device_id, COUNT(*) AS events, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen,
               COUNT(DISTINCT CAST("timestamp" AS DATE)) AS active_days FROM ev GROUP BY device_id),
ap AS (SELECT e.device_id, COUNT(DISTINCT a.app_id) AS apps,
              AVG(CASE WHEN a.is_active = 1 THEN 1.0 ELSE 0.0 END) AS active_share
       FROM app_events a JOIN {_OWNER_SQL} e USING (event_id) GROUP BY e.device_id)
SELECT per.device_id, per.events::BIGINT AS events, per.first_seen, per.last_seen,
       per.active_days::INTEGER AS active_days, coalesce(ap.apps, 0)::BIGINT AS apps, ap.active_share
FROM per LEFT JOIN ap USING (device_id)
"""


def missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: reports, reports without a usable location, and their share."""
    t = Tables(spark, data_dir)
    ev = t.events.distinct()
    unusable = (F.col("longitude").isNull() | F.col("latitude").isNull()
                | ((F.col("longitude") == 0.0) & (F.col("latitude") == 0.0)))
    per = ev.groupBy("device_id").agg(F.count(F.lit(1)).alias("events"),
                                      F.sum(F.when(unusable, 1).otherwise(0)).alias("unusable"))
    return per.select("device_id", F.col("events").cast("bigint"), F.col("unusable").cast("bigint"),
                      (F.col("unusable") / F.col("events")).alias("share"))


MISSING_COORDINATES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM device_events)
SELECT device_id, COUNT(*)::BIGINT AS events,
       SUM(CASE WHEN longitude IS NULL OR latitude IS NULL OR (longitude = 0.0 AND latitude = 0.0)
                THEN 1 ELSE 0 END)::BIGINT AS unusable,
       SUM(CASE WHEN longitude IS NULL OR latitude IS NULL OR (longitude = 0.0 AND latitude = 0.0)
                THEN 1 ELSE 0 END) / COUNT(*) AS share
FROM ev GROUP BY device_id
"""


def device_home_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's most frequent 0.1-degree cell among its located reports."""
    t = Tables(spark, data_dir)
    ev = t.events.distinct()
    located = ev.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                       & ~((F.col("longitude") == 0.0) & (F.col("latitude") == 0.0)))
    cell = located.select(
        "device_id",
        (F.floor(F.round(F.col("longitude") * 100) / 10) / 10).alias("lon_cell"),
        (F.floor(F.round(F.col("latitude") * 100) / 10) / 10).alias("lat_cell"))
    per = cell.groupBy("device_id", "lon_cell", "lat_cell").agg(F.count(F.lit(1)).alias("events"))
    # most events, then smaller lon_cell, then smaller lat_cell: a max over one struct per cell
    best = per.groupBy("device_id").agg(
        F.max(F.struct("events", (-F.col("lon_cell")).alias("nlon"), (-F.col("lat_cell")).alias("nlat"))).alias("b"),
        F.sum("events").alias("located"))
    return best.select("device_id", (-F.col("b.nlon")).alias("lon_cell"), (-F.col("b.nlat")).alias("lat_cell"),
                       F.col("b.events").cast("bigint").alias("events"), F.col("located").cast("bigint"))


DEVICE_HOME_CELL_SQL = """
WITH ev AS (SELECT DISTINCT * FROM device_events
            WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0.0 AND latitude = 0.0)),
c AS (SELECT device_id, floor(round(100 * longitude) / 10) / 10 AS lon_cell,
             floor(round(100 * latitude) / 10) / 10 AS lat_cell FROM ev),
per AS (SELECT device_id, lon_cell, lat_cell, COUNT(*) AS events FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY events DESC, lon_cell, lat_cell) AS k,
             SUM(events) OVER (PARTITION BY device_id) AS located FROM per)
SELECT device_id, lon_cell::DOUBLE AS lon_cell, lat_cell::DOUBLE AS lat_cell, events::BIGINT AS events,
       located::BIGINT AS located FROM r WHERE k = 1
"""


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and used apps per cleaned category name; ids sharing a name merge."""
    t = Tables(spark, data_dir)
    clean = F.lower(F.trim(F.col("category")))
    names = t.label_categories.select(
        "label_id", F.when(clean.isNull() | (clean == ""), F.lit("unknown")).otherwise(clean).alias("category"))
    used = t.app_events.select("app_id").distinct()
    labelled = (t.app_labels.select("app_id", "label_id").distinct().join(used, "app_id", "left_semi")
                .join(names, "label_id", "left")
                .select("app_id", F.coalesce("category", F.lit("unknown")).alias("category")).distinct())
    apps = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("apps"))
    devices = device_apps(t).join(labelled, "app_id").select("category", "device_id").distinct().groupBy(
        "category").agg(F.count(F.lit(1)).alias("devices"))
    return apps.join(devices, "category", "left").select(
        "category", F.col("apps").cast("bigint"), F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))


CATEGORY_REACH_SQL = f"""
WITH names AS (SELECT label_id, CASE WHEN lower(trim(category)) IS NULL OR lower(trim(category)) = ''
                                     THEN 'unknown' ELSE lower(trim(category)) END AS category
               FROM label_categories),
lab AS (SELECT DISTINCT l.app_id, coalesce(n.category, 'unknown') AS category
        FROM app_labels l LEFT JOIN names n USING (label_id)
        WHERE l.app_id IN (SELECT app_id FROM app_events)),
p AS (SELECT DISTINCT e.device_id, a.app_id FROM app_events a JOIN {_OWNER_SQL} e USING (event_id))
SELECT lab.category, COUNT(DISTINCT lab.app_id)::BIGINT AS apps, COUNT(DISTINCT p.device_id)::BIGINT AS devices
FROM lab LEFT JOIN p USING (app_id) GROUP BY lab.category
"""


def app_reach_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's reach among train and test devices, counts and shares, to spot drift."""
    t = Tables(spark, data_dir)
    splits = t.train.select("device_id", F.lit("train").alias("split")).unionByName(
        t.test.select("device_id", F.lit("test").alias("split")))
    pairs = device_apps(t).join(splits, "device_id")
    per = pairs.groupBy("app_id").agg(
        F.countDistinct(F.when(F.col("split") == "train", F.col("device_id"))).alias("train_devices"),
        F.countDistinct(F.when(F.col("split") == "test", F.col("device_id"))).alias("test_devices"))
    n_train = t.train.count()
    n_test = t.test.count()
    return per.select("app_id", F.col("train_devices").cast("bigint"), F.col("test_devices").cast("bigint"),
                      (F.col("train_devices") / F.lit(float(n_train))).alias("train_share"),
                      (F.col("test_devices") / F.lit(float(n_test))).alias("test_share"))


APP_REACH_BY_SPLIT_SQL = f"""
WITH p AS (SELECT DISTINCT e.device_id, a.app_id FROM app_events a JOIN {_OWNER_SQL} e USING (event_id)),
s AS (SELECT device_id, 'train' AS split FROM gender_age_train UNION ALL
      SELECT device_id, 'test' FROM gender_age_test),
j AS (SELECT p.app_id, s.split, p.device_id FROM p JOIN s USING (device_id))
SELECT app_id,
       COUNT(DISTINCT CASE WHEN split = 'train' THEN device_id END)::BIGINT AS train_devices,
       COUNT(DISTINCT CASE WHEN split = 'test' THEN device_id END)::BIGINT AS test_devices,
       COUNT(DISTINCT CASE WHEN split = 'train' THEN device_id END) / (SELECT COUNT(*) FROM gender_age_train)
         AS train_share,
       COUNT(DISTINCT CASE WHEN split = 'test' THEN device_id END) / (SELECT COUNT(*) FROM gender_age_test)
         AS test_share
FROM j GROUP BY app_id
"""


def brand_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (brand, model) pair of the devices' first phone rows, with device counts."""
    t = Tables(spark, data_dir)
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    pairs = first.groupBy("phone_brand", "device_model").agg(F.count(F.lit(1)).alias("devices"))
    brands = first.where(F.col("device_model").isNotNull()).groupBy("device_model").agg(
        F.countDistinct("phone_brand").alias("brands_with_model"))
    out = pairs.join(brands, pairs["device_model"].eqNullSafe(brands["device_model"]), "left").select(
        pairs["phone_brand"], pairs["device_model"], pairs["devices"], brands["brands_with_model"])
    return out.select("phone_brand", "device_model", F.col("devices").cast("bigint"),
                      F.col("brands_with_model").cast("bigint"))


BRAND_MODEL_CATALOG_SQL = f"""
WITH {_PHONE_FIRST_SQL},
pairs AS (SELECT phone_brand, device_model, COUNT(*) AS devices FROM phone_first GROUP BY ALL),
b AS (SELECT device_model, COUNT(DISTINCT phone_brand) AS n FROM phone_first
      WHERE device_model IS NOT NULL GROUP BY device_model)
SELECT p.phone_brand, p.device_model, p.devices::BIGINT AS devices, b.n::BIGINT AS brands_with_model
FROM pairs p LEFT JOIN b ON p.device_model = b.device_model
"""


def brand_model_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per (brand, model), per brand and overall, as one rollup."""
    t = Tables(spark, data_dir)
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    rolled = first.rollup("phone_brand", "device_model").agg(
        F.count(F.lit(1)).alias("devices"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    total = F.lit(float(first.count()))
    return rolled.select(level.cast("int").alias("level"), "phone_brand", "device_model",
                         F.col("devices").cast("bigint"), (F.col("devices") / total).alias("share"))


BRAND_MODEL_ROLLUP_SQL = f"""
WITH {_PHONE_FIRST_SQL},
r AS (SELECT 2 AS level, phone_brand, device_model, COUNT(*) AS devices FROM phone_first GROUP BY ALL
      UNION ALL SELECT 1, phone_brand, NULL, COUNT(*) FROM phone_first GROUP BY phone_brand
      UNION ALL SELECT 0, NULL, NULL, COUNT(*) FROM phone_first)
SELECT level::INTEGER AS level, phone_brand, device_model, devices::BIGINT AS devices,
       devices / (SELECT COUNT(*) FROM phone_first) AS share FROM r
"""
