"""The app co-usage graph: pair counts, connected components and random-walk rank.

Only apps used by at least ``min_devices`` devices can be in a qualifying
pair, so each device lists the pairs of those apps alone.  The pairs are
counted within each task before they are shuffled, so the shuffle grows with
the different pairs and no task holds more than one device's apps.

Components and ranks iterate joins over the edge table; every round's small
vertex table is written to the work folder, which bounds lineage and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.plans.reports import device_apps
from eventlearn.session import fresh_work_path
from eventlearn.sources.tables import Tables

MIN_SHARED_DEVICES = 20
DAMPING = 0.85
TOLERANCE = 1e-10


def cousage_pairs(pairs: DataFrame, min_devices: int = MIN_SHARED_DEVICES) -> DataFrame:
    """(app_a, app_b, devices, jaccard) for app pairs shared by at least ``min_devices`` devices.

    ``pairs`` holds distinct (device_id, app_id).
    """
    reach = pairs.groupBy("app_id").agg(F.count(F.lit(1)).alias("reach"))
    popular = reach.where(F.col("reach") >= min_devices)
    apps = pairs.join(popular, "app_id", "left_semi").groupBy("device_id").agg(
        F.sort_array(F.collect_list("app_id")).alias("apps"))
    later = F.slice("apps", F.col("at") + 2, F.size("apps"))
    listed = apps.select("apps", F.posexplode("apps").alias("at", "app_a")).select("app_a", F.explode(later).alias("app_b"))
    summed = listed.groupBy("app_a", "app_b").agg(F.count(F.lit(1)).alias("devices")).where(
        F.col("devices") >= min_devices)
    ra = popular.select(F.col("app_id").alias("app_a"), F.col("reach").alias("ra"))
    rb = popular.select(F.col("app_id").alias("app_b"), F.col("reach").alias("rb"))
    return summed.join(ra, "app_a").join(rb, "app_b").select(
        "app_a", "app_b", "devices", (F.col("devices") / (F.col("ra") + F.col("rb") - F.col("devices"))).alias("jaccard"))


def cousage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    path = fresh_work_path(spark, "cousage_pairs")
    cousage_pairs(device_apps(t)).write.parquet(path)
    return spark.read.parquet(path)


def app_cousage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """App pairs reported together by at least 20 devices, with their Jaccard overlap."""
    return cousage_edges(spark, data_dir)


APP_COUSAGE_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT e.device_id, a.app_id FROM app_events a
           JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)),
r AS (SELECT app_id, COUNT(*) AS reach FROM p GROUP BY app_id),
pp AS (SELECT x.app_id AS app_a, y.app_id AS app_b, COUNT(*) AS devices
       FROM p x JOIN p y ON x.device_id = y.device_id AND x.app_id < y.app_id
       WHERE x.app_id IN (SELECT app_id FROM r WHERE reach >= 20)
         AND y.app_id IN (SELECT app_id FROM r WHERE reach >= 20)
       GROUP BY ALL HAVING COUNT(*) >= 20)
SELECT pp.app_a, pp.app_b, pp.devices::BIGINT AS devices, pp.devices / (ra.reach + rb.reach - pp.devices) AS jaccard
FROM pp JOIN r ra ON ra.app_id = pp.app_a JOIN r rb ON rb.app_id = pp.app_b
"""


def _both_ways(edges: DataFrame, weight: bool = False) -> DataFrame:
    cols_ab = [F.col("app_a").alias("src"), F.col("app_b").alias("dst")]
    cols_ba = [F.col("app_b").alias("src"), F.col("app_a").alias("dst")]
    if weight:
        cols_ab.append(F.col("devices").alias("w"))
        cols_ba.append(F.col("devices").alias("w"))
    return edges.select(*cols_ab).unionByName(edges.select(*cols_ba))


def connected_components(edges: DataFrame) -> DataFrame:
    """(app_id, component, size): component = smallest app id reachable, by label propagation."""
    spark = edges.sparkSession
    arcs = _both_ways(edges)
    arcs_path = fresh_work_path(spark, "arcs")
    arcs.write.parquet(arcs_path)
    arcs = spark.read.parquet(arcs_path)
    labels = arcs.groupBy(F.col("src").alias("app_id")).agg(
        F.least(F.min("dst"), F.first("src")).alias("component"))
    while True:
        path = fresh_work_path(spark, "components")
        labels.write.parquet(path)
        labels = spark.read.parquet(path)
        spread = arcs.join(labels.select(F.col("app_id").alias("src"), F.col("component").alias("c")), "src")
        best = spread.groupBy(F.col("dst").alias("app_id")).agg(F.min("c").alias("cand"))
        nxt = labels.join(best, "app_id").select("app_id", F.least("component", "cand").alias("component"))
        changed = nxt.join(labels.withColumnRenamed("component", "old"), "app_id").where(
            F.col("component") != F.col("old")).limit(1).count()
        labels = nxt
        if not changed:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("app_id", "component", F.col("size").cast("bigint"))


def app_cousage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of the strong co-usage graph (isolated apps absent)."""
    return connected_components(cousage_edges(spark, data_dir))


def random_walk_rank(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(app_id, rank_score): stationary rank of the weighted undirected graph."""
    spark = edges.sparkSession
    arcs = _both_ways(edges, weight=True)
    out_weight = arcs.groupBy("src").agg(F.sum("w").alias("wsum"))
    trans = arcs.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("wsum")).alias("p"))
    trans_path = fresh_work_path(spark, "transitions")
    trans.write.parquet(trans_path)
    trans = spark.read.parquet(trans_path)
    vertices = out_weight.select(F.col("src").alias("app_id"))
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank_score", F.lit(0.0))
    ranks = vertices.withColumn("rank_score", F.lit(1.0 / n))
    while True:
        path = fresh_work_path(spark, "ranks")
        ranks.write.parquet(path)
        ranks = spark.read.parquet(path)
        flow = trans.join(ranks.select(F.col("app_id").alias("src"), "rank_score"), "src").groupBy(
            F.col("dst").alias("app_id")).agg(F.sum(F.col("rank_score") * F.col("p")).alias("inflow"))
        nxt = vertices.join(flow, "app_id", "left").select(
            "app_id", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
            .alias("rank_score"))
        delta = nxt.join(ranks.withColumnRenamed("rank_score", "old"), "app_id").agg(
            F.max(F.abs(F.col("rank_score") - F.col("old")))).first()[0]
        ranks = nxt
        if delta is None or delta <= tolerance:
            break
    return ranks


def app_rank_cousage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk centrality of apps over the weighted co-usage graph."""
    return random_walk_rank(cousage_edges(spark, data_dir))
