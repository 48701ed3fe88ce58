"""Low-dimensional vectors of apps, learned from which apps devices use together.

The device-by-app matrix is factorised with alternating least squares for implicit feedback (Spark ML): each
side's factors are solved block by block while the other's are fixed, so neither the matrix nor its product
with itself is ever held in one place.  Apps that the same devices use get vectors of the same direction.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.scalar import SEED
from eventlearn.operators.coding import apply_codes
from eventlearn.operators.ordering import dense_codes
from eventlearn.plans.usage import count_device_apps
from eventlearn.session import fresh_work_path
from eventlearn.sources.tables import Tables

DIMENSIONS = 16
#: Apps of fewer devices get no vector: it would only repeat those devices.
MIN_DEVICES = 3
ROUNDS = 10
#: How much more a use counts than its absence, and the penalty on long vectors.
CONFIDENCE, PENALTY = 10.0, 0.05


def app_vectors(counts: DataFrame, dimensions: int = DIMENSIONS, min_devices: int = MIN_DEVICES,
                seed: int = SEED) -> DataFrame:
    """``app_id``, ``devices`` and a unit ``vector`` for each app of at least ``min_devices`` devices.

    ``counts`` has one row per device and app with a ``weight``.  Runs agree to about three digits: sums of
    floats depend on the order in which blocks arrive.
    """
    spark = counts.sparkSession
    # stored, as four steps need them and each would join usage to reports again
    stored = fresh_work_path(spark, "app_vector_counts")
    counts.select("device_id", "app_id", "weight").write.parquet(stored)
    counts = spark.read.parquet(stored)
    reach = counts.groupBy("app_id").agg(F.count(F.lit(1)).alias("devices")).where(F.col("devices") >= min_devices)
    apps = dense_codes(reach, "app_id").join(reach, "app_id")
    devices = dense_codes(counts, "device_id", code_col="user")
    used = apply_codes(counts, apps.select("app_id", "code"), "app_id", unknown="skip").join(devices, "device_id")
    # written in a fixed order, as the order of ratings decides the last digits of the factors
    path = fresh_work_path(spark, "app_vectors")
    (used.select("user", F.col("code").alias("item"), "weight").repartitionByRange("user", "item")
     .sortWithinPartitions("user", "item").write.parquet(path))
    ratings = spark.read.parquet(path)
    if ratings.isEmpty():
        return spark.createDataFrame([], "app_id BIGINT, devices BIGINT, vector ARRAY<DOUBLE>")
    model = ALS(rank=dimensions, maxIter=ROUNDS, implicitPrefs=True, alpha=CONFIDENCE, regParam=PENALTY, seed=seed,
                userCol="user", itemCol="item", ratingCol="weight", checkpointInterval=-1).fit(ratings)
    vector = F.transform("features", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    return (model.itemFactors.join(apps, F.col("id") == F.col("code"))
            .select("app_id", "devices", F.transform(vector, lambda x: F.when(length > 0, x / length).otherwise(0.0)).alias("vector")))


def cosine(a: str | Column, b: str | Column) -> Column:
    """Similarity of two unit vectors, from -1 to 1."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def app_label_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of all apps that at least three devices use."""
    t = Tables(spark, data_dir)
    return app_vectors(count_device_apps(t.app_events, t.events))
