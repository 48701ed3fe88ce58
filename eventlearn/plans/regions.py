"""Cluster located reports into regions and give each device its main region.

Reports with a usable location (both coordinates present, not the 0/0 placeholder that
devices send without a fix) are clustered by Spark ML k-means on (longitude,
latitude).  Fitting is distributed (k-means|| initialisation, one aggregation
per iteration), and the model is k centres, whatever the data size.

Per device: the region holding most of its located reports (ties to the
smaller region id), how many reports that is, and its share.  Region counts
are one partial aggregation over (device, region); the per-device pick is a
``max`` over packed structs, so a device with millions of reports costs one
row per map task.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.scalar import SEED
from eventlearn.sources.tables import Tables

N_REGIONS = 20


def located_reports(events: DataFrame) -> DataFrame:
    """One row per distinct report with a usable location: (event_id, device_id, longitude, latitude)."""
    usable = (F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
              & ~((F.col("longitude") == 0) & (F.col("latitude") == 0)))
    return events.where(usable).dropDuplicates(["event_id"]).select("event_id", "device_id", "longitude", "latitude")


def fit_regions(located: DataFrame, k: int = N_REGIONS, seed: int = SEED):
    points = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features").transform(located)
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="region").fit(points)


def device_regions(located: DataFrame, model) -> DataFrame:
    """(device_id, region, region_reports, located_reports, region_share)."""
    points = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features").transform(located)
    assigned = model.transform(points).select("device_id", F.col("region").cast("int"))
    per_region = assigned.groupBy("device_id", "region").agg(F.count(F.lit(1)).alias("n"))
    # most reports first, then the smaller region id
    best = per_region.groupBy("device_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("region")).alias("neg"))).alias("_b"),
        F.sum("n").alias("located_reports"))
    return best.select(
        "device_id", (-F.col("_b.neg")).alias("region"), F.col("_b.n").alias("region_reports"),
        "located_reports", (F.col("_b.n") / F.col("located_reports")).alias("region_share"))


def device_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main k-means region of every device with located reports, for use as a region feature."""
    located = located_reports(Tables(spark, data_dir).events).persist()
    if located.limit(1).count() == 0:
        return spark.createDataFrame(
            [], "device_id BIGINT, region INT, region_reports BIGINT, located_reports BIGINT, region_share DOUBLE")
    model = fit_regions(located)
    return device_regions(located, model)
