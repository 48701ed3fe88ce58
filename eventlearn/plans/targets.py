"""Target encoding, stratified folds, class priors and label checks.

Folds are assigned per class: devices of a class are ordered by a seeded hash
of their id, and the k-th of them (0-based) goes to fold ``k mod 5 + 1``.
Within a class of n devices fold f then holds floor(n/5) devices, plus one if
f <= n mod 5, and the assignment depends on the seed and the ids only, never
on partitioning or file order.  Ranking inside a class uses ``row_numbers``,
which spreads a class holding a third of all devices over many tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.functions.scalar import N_FOLDS, SEED, expected_group
from eventlearn.models.evaluation import EPS
from eventlearn.operators.ordering import dense_codes, row_numbers
from eventlearn.session import stable_key, work_path
from eventlearn.sources.formats import write_int_lines
from eventlearn.sources.tables import Tables


def assign_folds(labelled: DataFrame, key: str = "device_id", label: str = "label",
                 n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 1..n_folds, balanced within each label, seeded by ``seed``."""
    shuffled = labelled.withColumn("_shuffle", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = row_numbers(shuffled, ["_shuffle", key], group_by=[label], out="_rank")
    return ranked.withColumn("fold", (F.pmod(F.col("_rank"), F.lit(n_folds)) + 1).cast("int")).drop(
        "_shuffle", "_rank")


def targets(t: Tables, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """(device_id, row_id, label, fold) of every training row."""
    train = t.get("gender_age_train", with_position=True)
    codes = dense_codes(train, "group")
    labelled = train.join(codes, "group").select(
        "device_id", F.col("position").alias("row_id"), F.col("code").alias("label"))
    return assign_folds(labelled, n_folds=n_folds, seed=seed).select("device_id", "row_id", "label", "fold")


def target_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class code and stratified fold of every training device.

    Also writes the labels and the folds as one integer per line in row order,
    the files the training and evaluation steps read.
    """
    t = Tables(spark, data_dir)
    out = targets(t).persist(StorageLevel.MEMORY_AND_DISK)
    base = work_path(spark, "targets", stable_key(data_dir, N_FOLDS, SEED))
    write_int_lines(out, "label", f"{base}/labels")
    write_int_lines(out, "fold", f"{base}/folds")
    return out


def stratified_fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per class and fold, every fold 1..5 of every class listed."""
    t = Tables(spark, data_dir)
    folds = targets(t)
    names = dense_codes(t.train, "group").withColumnRenamed("code", "label")
    counts = folds.groupBy("label", "fold").agg(F.count(F.lit(1)).alias("devices"))
    grid = names.select("group", "label", F.explode(F.sequence(F.lit(1), F.lit(N_FOLDS))).alias("fold"))
    return grid.join(counts, ["label", "fold"], "left").select(
        "group", F.col("fold").cast("int"), F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))


STRATIFIED_FOLD_SIZES_SQL = """
WITH n AS (SELECT "group", COUNT(*) AS n FROM gender_age_train GROUP BY "group")
SELECT n."group", f.fold::INTEGER AS fold,
       (n.n // 5 + CASE WHEN f.fold <= n.n % 5 THEN 1 ELSE 0 END)::BIGINT AS devices
FROM n, (SELECT unnest(range(1, 6)) AS fold) f
"""


def group_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's code, training rows, share and mean age."""
    t = Tables(spark, data_dir)
    codes = dense_codes(t.train, "group")
    stats = t.train.groupBy("group").agg(F.count(F.lit(1)).alias("devices"), F.avg("age").alias("mean_age"))
    # one row per group: the total over all groups is a window over a handful of rows
    total = F.sum("devices").over(Window.partitionBy())
    return stats.join(codes, "group").select(
        "group", "code", F.col("devices").cast("bigint"),
        (F.col("devices") / total).alias("share"), "mean_age")


GROUP_CLASS_PRIORS_SQL = """
SELECT "group", (row_number() OVER (ORDER BY "group") - 1)::INTEGER AS code, devices,
       devices / SUM(devices) OVER () AS share, mean_age
FROM (SELECT "group", COUNT(*)::BIGINT AS devices, AVG(age) AS mean_age FROM gender_age_train GROUP BY "group")
"""


def prior_fold_losses(folds: DataFrame, n_classes: int) -> DataFrame:
    """(fold, rows, log_loss) of class-prior predictions, folds 1..k and pooled as 0.

    A device in fold f is predicted by the label shares of the other folds.
    Only (fold, label) counts are aggregated; the prediction of a fold is the
    same for all its devices, so no per-device array is built.
    """
    counts = folds.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n"))
    # one row per fold: the grand total is a window over a handful of rows
    fold_sizes = counts.groupBy("fold").agg(F.sum("n").alias("n_fold")).withColumn(
        "n_all", F.sum("n_fold").over(Window.partitionBy()))
    label_totals = counts.groupBy("label").agg(F.sum("n").alias("n_label"))
    labels = F.sequence(F.lit(0), F.lit(n_classes - 1))
    grid = fold_sizes.select("fold", "n_fold", "n_all", F.explode(labels).alias("label"))
    shares = (grid.join(label_totals, "label", "left").join(counts, ["fold", "label"], "left")
              .select("fold", "label", "n_fold",
                      F.coalesce("n", F.lit(0)).alias("n"),
                      ((F.coalesce("n_label", F.lit(0)) - F.coalesce("n", F.lit(0)))
                       / (F.col("n_all") - F.col("n_fold"))).alias("share")))
    clip = F.greatest(F.least(F.col("share"), F.lit(1.0 - EPS)), F.lit(EPS))
    norm = shares.withColumn("_p", clip).groupBy("fold").agg(F.sum("_p").alias("_z"))
    per = shares.withColumn("_p", clip).join(norm, "fold").withColumn(
        "_loss", -F.log(F.col("_p") / F.col("_z")))
    per_fold = per.groupBy("fold").agg(F.sum(F.col("n") * F.col("_loss")).alias("_sum"),
                                       F.sum("n").alias("rows"))
    pooled = per_fold.agg(F.sum("_sum").alias("_sum"), F.sum("rows").alias("rows")).withColumn("fold", F.lit(0))
    both = per_fold.unionByName(pooled)
    return both.select(F.col("fold").cast("int"), F.col("rows").cast("bigint"),
                       (F.col("_sum") / F.col("rows")).alias("log_loss"))


def prior_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of class-prior predictions per fold and pooled."""
    t = Tables(spark, data_dir)
    folds = targets(t).persist(StorageLevel.MEMORY_AND_DISK)
    n_classes = folds.agg(F.max("label")).first()[0] + 1
    return prior_fold_losses(folds, n_classes)


def label_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose group differs from the one gender and age imply."""
    t = Tables(spark, data_dir)
    checked = t.train.withColumn("expected_group", expected_group("gender", "age"))
    bad = ~F.coalesce(F.col("group") == F.col("expected_group"), F.lit(False))
    return checked.where(bad).select("device_id", "gender", "age", "group", "expected_group")


LABEL_CONSISTENCY_CHECK_SQL = """
WITH x AS (
  SELECT *, CASE WHEN gender IN ('M', 'F') AND age IS NOT NULL THEN gender ||
           CASE WHEN age <= 18 THEN '18-' WHEN age <= 24 THEN '19-24' WHEN age <= 29 THEN '25-29'
                WHEN age <= 34 THEN '30-34' WHEN age <= 44 THEN '35-44' ELSE '45+' END END AS expected_group
  FROM gender_age_train
)
SELECT device_id, gender, age, "group", expected_group FROM x
WHERE NOT coalesce("group" = expected_group, false)
"""
