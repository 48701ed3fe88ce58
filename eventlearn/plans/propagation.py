"""Spread group shares from labelled devices to test devices through the apps they share.

One step of label propagation on the device-app graph:

1. each app gets the group shares of the labelled (training) devices that
   use it: ``share[a, c] = devices of class c using a / labelled devices using a``;
2. each test device gets the mean of those shares over its apps that have
   labelled users; a device without such an app gets the class prior.

Everything stays in long form (app, class, share) and (device, class, sum),
so no array or group is ever as large as an app's audience.  The hot side of
each join (a popular app's many users) meets one row per (app, class) on the
other side; AQE splits the skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.plans.dictionaries import group_codes
from eventlearn.plans.usage import count_device_apps
from eventlearn.sources.tables import Tables


def _dense(long: DataFrame, key: str, n_classes: int) -> DataFrame:
    """(key, probability) from (key, code, value), zeros where a class is absent."""
    packed = long.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("code", "value"))).alias("_m"))
    return packed.select(key, F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)),
                                          lambda c: F.coalesce(F.col("_m")[c], F.lit(0.0))).alias("probability"))


def propagate_group_shares(device_apps: DataFrame, labelled: DataFrame, targets: DataFrame,
                           n_classes: int) -> DataFrame:
    """(device_id, apps, labelled_apps, probability) for every target device.

    ``device_apps``: distinct (device_id, app_id); ``labelled``: distinct
    (device_id, code); ``targets``: (device_id) to score.
    """
    by_class = device_apps.join(labelled, "device_id").groupBy("app_id", "code").agg(
        F.count(F.lit(1)).alias("n"))
    totals = by_class.groupBy("app_id").agg(F.sum("n").alias("total"))
    shares = by_class.join(totals, "app_id").select("app_id", "code", (F.col("n") / F.col("total")).alias("share"))
    target_apps = device_apps.join(targets, "device_id")
    reach = target_apps.join(totals.select("app_id", F.lit(1).alias("_labelled")), "app_id", "left").groupBy(
        "device_id").agg(F.count(F.lit(1)).alias("apps"), F.count("_labelled").alias("labelled_apps"))
    sums = target_apps.join(shares, "app_id").groupBy("device_id", "code").agg(F.sum("share").alias("s"))
    spread = sums.join(reach, "device_id").select(
        "device_id", "code", (F.col("s") / F.col("labelled_apps")).alias("value"))
    spread = _dense(spread, "device_id", n_classes)

    # one count per class (a dozen numbers) makes the fallback a literal
    per_class = {int(r["code"]): r["n"] for r in labelled.groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(per_class.values())
    prior = F.array(*[F.lit(per_class.get(c, 0) / total if total else 0.0) for c in range(n_classes)])

    rows = targets.join(reach, "device_id", "left").join(spread, "device_id", "left")
    return rows.select(
        "device_id", F.coalesce("apps", F.lit(0)).cast("bigint").alias("apps"),
        F.coalesce("labelled_apps", F.lit(0)).cast("bigint").alias("labelled_apps"),
        F.coalesce("probability", prior).alias("probability"))


def group_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shares of each test device, spread from training devices through shared apps."""
    t = Tables(spark, data_dir)
    codes = group_codes(t.train)
    n_classes = codes.count()
    device_apps = count_device_apps(t.app_events, t.events).select("device_id", "app_id")
    labelled = t.train.join(codes, "group").select("device_id", "code").distinct()
    targets = t.test.select("device_id").where(F.col("device_id").isNotNull()).distinct()
    return propagate_group_shares(device_apps, labelled, targets, n_classes)
