"""Approximate answers in bounded memory: sketches and seeded samples.

* distinct devices per app: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation, so a 5% error is five deviations away;
* percentiles of reports per device: ``percentile_approx`` with accuracy
  10 000 (rank error at most 0.01% of the devices);
* heavy-hitter apps: Spark's frequent-items pass (Misra-Gries counters per
  partition, at most 1/support of them) proposes candidates, and an exact
  count over just those candidates (a broadcast of a proven-bounded list)
  gives their rows;
* label reach from a 1% device sample: a seeded hash of the device id keeps
  or drops all of a device's rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.scalar import SEED, seeded_unit
from eventlearn.plans.usage import attach_event_owner, event_devices
from eventlearn.sources.tables import Tables

# Log2 of the registers of a distinct-count sketch; counts of a hundred or so stay exact.
SKETCH_BITS = 14
# Accuracy of percentile_approx: rank error below 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000
# Support of the frequent-items pass: every app above it is a candidate.
HEAVY_SUPPORT = 0.005
# Share of all usage rows that makes an app a heavy hitter.
HEAVY_SHARE = 0.01
# Share of devices kept by the exploration sample.
SAMPLE_SHARE = 0.01


def approx_distinct_devices_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting devices per app, from one sketch per app."""
    t = Tables(spark, data_dir)
    owned = attach_event_owner(t.app_events.select("event_id", "app_id"), t.events, "inner")
    est = owned.groupBy("app_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", SKETCH_BITS)).alias("devices_estimate"))
    return est.select("app_id", F.col("devices_estimate").cast("bigint"))




def approx_events_per_device_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of distinct reports per device, with the exact device count."""
    t = Tables(spark, data_dir)
    per = t.events.select("device_id", "event_id").distinct().groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"))
    ps = [0.5, 0.9, 0.99, 0.999]
    agg = per.agg(F.percentile_approx("events", ps, PERCENTILE_ACCURACY).alias("q"),
                  F.count(F.lit(1)).alias("devices"))
    rows = agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("e")))
                      .alias("z"), "devices")
    return rows.select(F.col("z.p").alias("p"), F.col("z.e").cast("bigint").alias("events"),
                       F.col("devices").cast("bigint"))


def heavy_hitter_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps holding at least 1% of all usage rows, with their row counts."""
    t = Tables(spark, data_dir)
    apps = t.app_events.select("app_id")
    found = apps.stat.freqItems(["app_id"], support=HEAVY_SUPPORT).first()[0]
    candidates = [int(a) for a in (found or [])]
    total = apps.count()
    if not candidates:
        return spark.createDataFrame([], "app_id bigint, rows_estimate bigint")
    # at most 1/support candidates, so the filter list has a proven bound
    counts = apps.where(F.col("app_id").isin(candidates)).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(HEAVY_SHARE * total)).select(
        "app_id", F.col("rows_estimate").cast("bigint"))


HEAVY_HITTER_APPS_SQL = """
SELECT app_id, COUNT(*)::BIGINT AS rows_estimate FROM app_events GROUP BY app_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM app_events)
"""


def approx_app_label_counts_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reaching each label, estimated from a seeded 1% sample of devices."""
    t = Tables(spark, data_dir)
    owners = event_devices(t.events)
    sampled = owners.where(seeded_unit(SEED, "device_id") < F.lit(SAMPLE_SHARE))
    pairs = (t.app_events.select("event_id", "app_id").join(sampled, "event_id")
             .select("device_id", "app_id").distinct())
    labels = pairs.join(t.app_labels.select("app_id", "label_id").distinct(), "app_id").select(
        "device_id", "label_id").distinct()
    per = labels.groupBy("label_id").agg(F.count(F.lit(1)).alias("n"))
    return per.select("label_id", (F.col("n") * F.lit(int(round(1 / SAMPLE_SHARE)))).cast("bigint")
                      .alias("devices_estimate"))
