"""Linear out-of-fold baselines and the LibSVM round trip of the feature matrix."""

import math
import os

import pytest
from pyspark.sql import functions as F
from eventlearn.plans import features


def test_libsvm_round_trip_keeps_every_vector(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    back = features.libsvm_round_trip(spark, data_dir)
    written = features.device_feature_matrix(spark, data_dir).select(
        "split", "row_id", "device_id", F.col("indices").alias("i0"), F.col("values").alias("v0"),
        F.coalesce(F.col("label").cast("double"), F.lit(0.0)).alias("l0"))
    joined = back.join(written, ["split", "row_id", "device_id"], "full")
    assert joined.where("indices IS NULL OR i0 IS NULL").count() == 0
    assert joined.where("indices != i0 OR label != l0").count() == 0
    diff = joined.select(F.max(F.aggregate(
        F.arrays_zip("values", "v0"), F.lit(0.0),
        lambda acc, p: F.greatest(acc, F.abs(p["values"] - p["v0"])))).alias("d")).first()["d"]
    assert diff is None or diff < 1e-6
    assert back.select("width").distinct().count() == 1
