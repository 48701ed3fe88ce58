"""Devices with very similar sets of apps, through an index of banded signatures.

A set's signature holds the smallest hash of its apps under each of ``BANDS * ROWS`` hash functions.  Two sets
agree in one of them as often as they share apps, so sets of similarity s have some band of ``ROWS`` equal
values with probability 1 - (1 - s^ROWS)^BANDS: 0.995 at 0.8, and 0.07 at 0.4.  Sets that share a band are
compared exactly.

Equal sets are joined first and stand in the index once, however many devices have them.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.plans.reports import device_apps
from eventlearn.session import fresh_work_path
from eventlearn.sources.tables import Tables

BANDS, ROWS = 16, 6
SIMILAR = 0.8


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_work_path(df.sparkSession, "similar_devices", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def similar_sets(sets: DataFrame, least: float = SIMILAR) -> DataFrame:
    """(``a``, ``b``, ``similarity``) for nearly all pairs of ``sets`` (``id``, ``apps``) that share ``least`` of their apps.

    ``apps`` holds distinct values; all sets differ.  A set can only resemble one of a similar size, so sizes
    are dealt to classes, and a set meets those of its own class and the next.
    """
    # classes are so wide that similar sizes are in one class or in neighbours
    size_class = F.floor(F.log(F.size("apps").cast("double")) / F.lit(-log(least)) + 1e-9)
    value = lambda seed: F.array_min(F.transform("apps", lambda app: F.xxhash64(app, F.lit(seed))))
    bands = F.array(*[F.xxhash64(F.lit(band), *[value(band * ROWS + row) for row in range(ROWS)]) for band in range(BANDS)])
    index = _stored(sets.select("id", F.size("apps").alias("n"), size_class.alias("class"), F.explode(bands).alias("band")), "index")
    # bands of a single set can't bring it together with another
    shared = index.groupBy("band").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("band")
    index = index.join(shared, "band")
    left = index.select("band", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("class").alias("own"),
                        F.explode(F.array("class", F.col("class") + 1)).alias("class"))
    right = index.select("band", F.col("id").alias("b"), F.col("n").alias("n_b"), "class")
    met = left.join(right, ["band", "class"]).where(
        ((F.col("own") < F.col("class")) | (F.col("a") < F.col("b")))
        & (F.least("n_a", "n_b") >= F.lit(least) * F.greatest("n_a", "n_b")))
    pairs = _stored(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("apps").alias(f"apps_{name}"))
    both = F.size(F.array_intersect("apps_a", "apps_b"))
    similarity = both / (F.size("apps_a") + F.size("apps_b") - both)
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", similarity.alias("similarity"))
            .where(F.col("similarity") >= least))


def similar_devices(used: DataFrame, least: float = SIMILAR) -> DataFrame:
    """(``device_a``, ``device_b``, ``similarity``) from ``used``, the distinct pairs of ``device_id`` and ``app_id``.

    Devices with equal sets are represented by the smallest: each of the others is paired with it only, at
    similarity 1, and it alone is paired with devices of other sets.
    """
    apps = used.groupBy("device_id").agg(F.sort_array(F.collect_list("app_id")).alias("apps"))
    named = _stored(apps.select("device_id", "apps", F.sha2(F.concat_ws(",", F.col("apps").cast("array<string>")), 256).alias("name")), "sets")
    sets = _stored(named.groupBy("name").agg(F.min(F.struct("device_id", "apps")).alias("x"))
                   .select("name", F.col("x.device_id").alias("id"), "x.apps"), "distinct")
    equal = (named.select("name", "device_id").join(sets.select("name", "id"), "name").where("device_id != id")
             .select(F.col("id").alias("device_a"), F.col("device_id").alias("device_b"), F.lit(1.0).alias("similarity")))
    return equal.union(similar_sets(sets.select("id", "apps"), least))


def approx_device_app_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of devices that have at least four fifths of their apps in common."""
    return similar_devices(device_apps(Tables(spark, data_dir)).where("device_id is not null"))
