"""The gender-age mix of each app's users, from known groups and predicted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators.ordering import dense_codes, first_rows
from eventlearn.plans.training import extra_trees_test_predict
from eventlearn.plans.usage import attach_event_owner
from eventlearn.sources.tables import Tables


def audience(device_apps: DataFrame, known: DataFrame, predicted: DataFrame, groups: list[str]) -> DataFrame:
    """Devices, known devices, expected devices and their share for each app and group.

    ``device_apps``: distinct device_id, app_id.  ``known``: device_id, code of its group.  ``predicted``:
    device_id and a probability per code; a device that is known too counts as known only.  Each app's
    groups are summed side by side, so its devices aren't multiplied by the number of groups.
    """
    guessed = predicted.join(known, "device_id", "left_anti").select(
        "device_id", F.lit(None).cast("int").alias("code"), "probability")
    people = known.select("device_id", "code", F.lit(None).cast("array<double>").alias("probability")).unionByName(guessed)
    is_known = [F.coalesce(F.col("code") == i, F.lit(False)).cast("int") for i in range(len(groups))]
    sums = device_apps.join(people, "device_id").groupBy("app_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.array(*[F.struct(F.lit(g).alias("group"), F.sum(k).alias("known_devices"),
                           F.sum(F.coalesce(F.get("probability", F.lit(i)), k.cast("double"))).alias("expected_devices"))
                  for i, (g, k) in enumerate(zip(groups, is_known))]).alias("groups"))
    return sums.select("app_id", "devices", F.inline("groups")).select(
        "app_id", "group", "devices", "known_devices", "expected_devices",
        (F.col("expected_devices") / F.col("devices")).alias("share"))


def app_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's users by group: training devices by their own, test devices by the forest's probabilities.

    A device uses an app that any of its reports lists, active or not.  Of repeated training rows of a device
    the first one with a group counts.
    """
    t = Tables(spark, data_dir)
    codes = dense_codes(t.train, "group")
    groups = [r["group"] for r in codes.orderBy("code").collect()]  # a dozen
    labelled = t.get("gender_age_train", with_position=True).join(codes, "group")
    known = first_rows(labelled, ["device_id"], "position", ["code"]).select("device_id", "code")
    device_apps = attach_event_owner(t.app_events.select("event_id", "app_id"), t.events, "inner").select(
        "device_id", "app_id").distinct()
    predicted = extra_trees_test_predict(spark, data_dir).dropDuplicates(["device_id"])
    return audience(device_apps, known, predicted, groups)
