"""The device feature job: raw tables -> one sparse vector and label per device.

Four blocks are stacked in a fixed order, each as wide as its dictionary, so
both splits share one layout and one total width:

    brand one-hot | model one-hot | app log-counts | label log-counts

Everything stays in long form ``(split, device_id, code, value)`` until the
final per-device assembly; no dense matrix is ever built.  A device without
phone row or usage keeps its row with empty arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators.coding import ERROR, apply_codes
from eventlearn.plans.dictionaries import (app_codes, brand_codes, group_codes, label_codes,
                                           model_codes, phone_first_rows)
from eventlearn.plans.usage import count_device_apps, count_device_labels
from eventlearn.sources.tables import Tables

BLOCKS = ("brand", "model", "app", "label")


@dataclass
class FeatureDictionaries:
    """The fitted dictionaries of the feature job and the layout they imply."""

    brand: DataFrame  # phone_brand, code
    model: DataFrame  # device_model, code
    app: DataFrame  # app_id, code
    label: DataFrame  # label_id, code
    group: DataFrame  # group, code
    widths: dict

    @property
    def offsets(self) -> dict:
        out, start = {}, 0
        for block in BLOCKS:
            out[block] = start
            start += self.widths[block]
        return out

    @property
    def width(self) -> int:
        return sum(self.widths[b] for b in BLOCKS)

    @property
    def n_classes(self) -> int:
        return self.widths["group"]

    def save(self, path: str) -> None:
        for name in (*BLOCKS, "group"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureDictionaries":
        frames = {name: spark.read.parquet(f"{path}/{name}") for name in (*BLOCKS, "group")}
        widths = {name: _size(df) for name, df in frames.items()}
        return cls(widths=widths, **frames)


def _size(codes: DataFrame) -> int:
    """Width of a dictionary: its largest code plus one (codes are gapless)."""
    top = codes.agg(F.max("code")).first()[0]
    return 0 if top is None else int(top) + 1


def fit_dictionaries(t: Tables) -> FeatureDictionaries:
    """Fit the five dictionaries once, each over its own population."""
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    frames = {
        "brand": brand_codes(first),
        "model": model_codes(first),
        "app": app_codes(t.app_events),
        "label": label_codes(t.app_labels, t.app_events),
        "group": group_codes(t.train),
    }
    # reused by every block and split; the lineage is deterministic, so a lost
    # cached block is recomputed to the same codes
    frames = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in frames.items()}
    widths = {k: v.count() for k, v in frames.items()}
    return FeatureDictionaries(widths=widths, **frames)


def split_devices(t: Tables) -> DataFrame:
    """(split, device_id, row_id, group) for every train and test row."""
    train = t.get("gender_age_train", with_position=True).select(
        F.lit("train").alias("split"), "device_id", F.col("position").alias("row_id"), "group")
    test = t.get("gender_age_test", with_position=True).select(
        F.lit("test").alias("split"), "device_id", F.col("position").alias("row_id"),
        F.lit(None).cast("string").alias("group"))
    return train.unionByName(test)


def one_hot_block(devices: DataFrame, first_phone: DataFrame, column: str, codes: DataFrame,
                  unknown: str = ERROR) -> DataFrame:
    """A single 1.0 at the code of the device's brand or model; none when null."""
    phones = devices.select("split", "device_id").join(first_phone.select("device_id", column), "device_id")
    coded = apply_codes(phones, codes, column, unknown)
    return coded.select("split", "device_id", F.col("code").cast("int").alias("code"),
                        F.lit(1.0).alias("value"))


def bag_block(devices: DataFrame, counts: DataFrame, key: str, codes: DataFrame, unknown: str = ERROR) -> DataFrame:
    """Log-damped counts of a device's apps or labels at their codes."""
    joined = apply_codes(counts.join(devices.select("split", "device_id"), "device_id"), codes, key, unknown)
    return joined.select("split", "device_id", F.col("code").cast("int").alias("code"),
                         F.col("weight").alias("value"))


@dataclass
class FeatureBlocks:
    brand: DataFrame
    model: DataFrame
    app: DataFrame
    label: DataFrame


def build_blocks(t: Tables, dicts: FeatureDictionaries, devices: DataFrame | None = None,
                 app_events: DataFrame | None = None, events: DataFrame | None = None,
                 unknown: str = ERROR) -> FeatureBlocks:
    """The four blocks in long form for the given devices (default: both splits).

    A value that the dictionaries don't know fails the job, or is left out with ``unknown="skip"``.
    """
    devices = devices if devices is not None else split_devices(t)
    app_events = app_events if app_events is not None else t.app_events
    events = events if events is not None else t.events
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    apps = count_device_apps(app_events, events)
    labels = count_device_labels(apps, t.app_labels)
    return FeatureBlocks(
        brand=one_hot_block(devices, first, "phone_brand", dicts.brand, unknown),
        model=one_hot_block(devices, first, "device_model", dicts.model, unknown),
        app=bag_block(devices, apps, "app_id", dicts.app, unknown),
        label=bag_block(devices, labels, "label_id", dicts.label, unknown),
    )


def stack_blocks(devices: DataFrame, blocks: FeatureBlocks, dicts: FeatureDictionaries) -> DataFrame:
    """One row per device: sorted 0-based ``indices`` and their ``values``.

    Each block's codes are shifted by its offset; the per-device collect is
    bounded by the device's own non-zeros, not by the data size.
    """
    offsets = dicts.offsets
    parts = [
        getattr(blocks, b).select("split", "device_id", (F.col("code") + F.lit(offsets[b])).alias("idx"),
                                  "value")
        for b in BLOCKS
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    vectors = long.groupBy("split", "device_id").agg(
        F.sort_array(F.collect_list(F.struct("idx", "value"))).alias("_entries"))
    labelled = devices.join(dicts.group, "group", "left") if "group" in devices.columns else devices
    joined = labelled.join(vectors, ["split", "device_id"], "left")
    empty_i = F.array().cast("array<int>")
    empty_v = F.array().cast("array<double>")
    return joined.select(
        "split", "device_id", F.col("row_id").cast("bigint").alias("row_id"),
        F.col("code").cast("int").alias("label") if "code" in joined.columns else F.lit(None).cast("int").alias("label"),
        F.coalesce(F.transform("_entries", lambda e: e["idx"].cast("int")), empty_i).alias("indices"),
        F.coalesce(F.transform("_entries", lambda e: e["value"]), empty_v).alias("values"),
    )


def build_feature_matrix(t: Tables, dicts: FeatureDictionaries | None = None) -> tuple[DataFrame, FeatureDictionaries]:
    dicts = dicts or fit_dictionaries(t)
    devices = split_devices(t)
    blocks = build_blocks(t, dicts, devices)
    return stack_blocks(devices, blocks, dicts), dicts


# ---- jobs -------------------------------------------------------------------

def brand_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1.0 at the brand code for every split device with a phone brand."""
    t = Tables(spark, data_dir)
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    return one_hot_block(split_devices(t), first, "phone_brand", brand_codes(first))


def model_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1.0 at the model code for every split device with a model name."""
    t = Tables(spark, data_dir)
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    return one_hot_block(split_devices(t), first, "device_model", model_codes(first))


def app_bag_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded, log-damped app counts of every split device with usage."""
    t = Tables(spark, data_dir)
    apps = count_device_apps(t.app_events, t.events)
    return bag_block(split_devices(t), apps, "app_id", app_codes(t.app_events))


def label_bag_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded, log-damped label counts of every split device with labelled apps."""
    t = Tables(spark, data_dir)
    apps = count_device_apps(t.app_events, t.events)
    labels = count_device_labels(apps, t.app_labels)
    return bag_block(split_devices(t), labels, "label_id", label_codes(t.app_labels, t.app_events))


def device_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse feature vector, row id and label of every train and test device.

    Also writes both splits as LibSVM text (1-based indices, label 0 for test)
    with the shared total width, as the training step reads them.
    """
    from eventlearn.session import stable_key, work_path
    from eventlearn.sources.formats import write_libsvm

    t = Tables(spark, data_dir)
    features, dicts = build_feature_matrix(t)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    out = work_path(spark, "features", stable_key(data_dir))
    for split in ("train", "test"):
        write_libsvm(features.where(F.col("split") == split), f"{out}/{split}", dicts.width)
    return features


def split_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless 0-based stored-order ids of train and test rows, per split."""
    t = Tables(spark, data_dir)
    return split_devices(t).select("split", "device_id", "row_id")


SPLIT_ROW_IDS_SQL = """
SELECT 'train' AS split, device_id, (row_number() OVER () - 1)::BIGINT AS row_id FROM gender_age_train
UNION ALL
SELECT 'test' AS split, device_id, (row_number() OVER () - 1)::BIGINT AS row_id FROM gender_age_test
"""


def train_test_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows then test rows by column name; test columns of the target stay null."""
    t = Tables(spark, data_dir)
    train = t.train.select(F.lit("train").alias("split"), "device_id", "gender", "age", "group")
    test = t.test.select(F.lit("test").alias("split"), "device_id")
    return train.unionByName(test, allowMissingColumns=True).select(
        "split", "device_id", "gender", "age", "group")


TRAIN_TEST_UNION_SQL = """
SELECT 'train' AS split, device_id, gender, age, "group" FROM gender_age_train
UNION ALL
SELECT 'test' AS split, device_id, NULL::VARCHAR, NULL::INTEGER, NULL::VARCHAR FROM gender_age_test
"""


def input_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of the values each dictionary is built from."""
    from eventlearn.plans.usage import observed_item_tags

    t = Tables(spark, data_dir)
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    measures = [
        ("brands", first.agg(F.countDistinct("phone_brand"))),
        ("models", first.agg(F.countDistinct("device_model"))),
        ("apps", t.app_events.agg(F.countDistinct("app_id"))),
        ("labels", observed_item_tags(t.app_labels, t.app_events).agg(F.countDistinct("label_id"))),
        ("events", t.events.agg(F.countDistinct("event_id"))),
        ("devices_with_events", t.events.agg(F.countDistinct("device_id"))),
        ("groups", t.train.agg(F.countDistinct("group"))),
    ]
    frames = [df.select(F.lit(name).alias("measure"), F.col(df.columns[0]).cast("bigint").alias("distinct_values"))
              for name, df in measures]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


INPUT_CARDINALITIES_SQL = """
WITH phone_pos AS (SELECT *, row_number() OVER () - 1 AS position FROM phone_brand_device_model),
phone_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY position) AS k FROM phone_pos)
  WHERE k = 1
)
SELECT 'brands' AS measure, COUNT(DISTINCT phone_brand)::BIGINT AS distinct_values FROM phone_first
UNION ALL SELECT 'models', COUNT(DISTINCT device_model)::BIGINT FROM phone_first
UNION ALL SELECT 'apps', COUNT(DISTINCT app_id)::BIGINT FROM app_events
UNION ALL SELECT 'labels', COUNT(DISTINCT label_id)::BIGINT FROM app_labels
  WHERE app_id IN (SELECT app_id FROM app_events)
UNION ALL SELECT 'events', COUNT(DISTINCT event_id)::BIGINT FROM device_events
UNION ALL SELECT 'devices_with_events', COUNT(DISTINCT device_id)::BIGINT FROM device_events
UNION ALL SELECT 'groups', COUNT(DISTINCT "group")::BIGINT FROM gender_age_train
"""


def block_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, width, offset and stored entries of each block per split."""
    t = Tables(spark, data_dir)
    dicts = fit_dictionaries(t)
    devices = split_devices(t)
    blocks = build_blocks(t, dicts, devices)
    offsets = dicts.offsets
    rows = devices.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    for b in BLOCKS:
        nnz = getattr(blocks, b).groupBy("split").agg(F.count(F.lit(1)).alias("nonzeros"))
        parts.append(nnz.select("split", F.lit(b).alias("block"), "nonzeros",
                                F.lit(dicts.widths[b]).alias("width"), F.lit(offsets[b]).alias("offset")))
    per_block = parts[0]
    for p in parts[1:]:
        per_block = per_block.unionByName(p)
    layout = F.array(*[F.struct(F.lit(b).alias("block"), F.lit(dicts.widths[b]).alias("width"),
                                F.lit(offsets[b]).alias("offset")) for b in BLOCKS],
                     F.struct(F.lit("all").alias("block"), F.lit(dicts.width).alias("width"),
                              F.lit(0).alias("offset")))
    grid = rows.select("split", "rows", F.explode(layout).alias("_b")).select(
        "split", "rows", "_b.block", "_b.width", "_b.offset")
    nnz_all = per_block.groupBy("split").agg(F.sum("nonzeros").alias("nonzeros")).withColumn("block", F.lit("all"))
    nnz = per_block.select("split", "block", "nonzeros").unionByName(nnz_all)
    out = grid.join(nnz, ["split", "block"], "left")
    return out.select("split", "block", F.col("rows").cast("bigint"), F.col("width").cast("int"),
                      F.col("offset").cast("int"), F.coalesce("nonzeros", F.lit(0)).cast("bigint").alias("nonzeros"))


# ---- reference SQL ----------------------------------------------------------

_SPLITS_SQL = """
splits AS (
  SELECT 'train' AS split, device_id, (row_number() OVER () - 1)::BIGINT AS row_id, "group" FROM gender_age_train
  UNION ALL
  SELECT 'test', device_id, (row_number() OVER () - 1)::BIGINT, NULL FROM gender_age_test
),
phone_pos AS (SELECT *, row_number() OVER () - 1 AS position FROM phone_brand_device_model),
phone_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY position) AS k FROM phone_pos)
  WHERE k = 1
),
brand_dict AS (
  SELECT phone_brand, (row_number() OVER (ORDER BY phone_brand) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT phone_brand FROM phone_first WHERE phone_brand IS NOT NULL)
),
model_dict AS (
  SELECT device_model, (row_number() OVER (ORDER BY device_model) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT device_model FROM phone_first WHERE device_model IS NOT NULL)
),
app_dict AS (
  SELECT app_id, (row_number() OVER (ORDER BY app_id) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT app_id FROM app_events)
),
label_dict AS (
  SELECT label_id, (row_number() OVER (ORDER BY label_id) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT label_id FROM app_labels WHERE app_id IN (SELECT app_id FROM app_events))
),
group_dict AS (
  SELECT "group", (row_number() OVER (ORDER BY "group") - 1)::INTEGER AS code
  FROM (SELECT DISTINCT "group" FROM gender_age_train)
),
dev_app AS (
  SELECT e.device_id, a.app_id, COUNT(*) AS n
  FROM app_events a JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
  GROUP BY e.device_id, a.app_id
),
dev_label AS (
  SELECT p.device_id, l.label_id, COUNT(*) AS n
  FROM (SELECT DISTINCT device_id, app_id FROM dev_app) p JOIN app_labels l USING (app_id)
  GROUP BY p.device_id, l.label_id
),
brand_block AS (
  SELECT s.split, s.device_id, b.code, 1.0::DOUBLE AS value
  FROM splits s JOIN phone_first p USING (device_id) JOIN brand_dict b USING (phone_brand)
),
model_block AS (
  SELECT s.split, s.device_id, m.code, 1.0::DOUBLE AS value
  FROM splits s JOIN phone_first p USING (device_id) JOIN model_dict m USING (device_model)
),
app_block AS (
  SELECT s.split, s.device_id, d.code, log2(1 + c.n) AS value
  FROM dev_app c JOIN splits s USING (device_id) JOIN app_dict d USING (app_id)
),
label_block AS (
  SELECT s.split, s.device_id, d.code, log2(1 + c.n) AS value
  FROM dev_label c JOIN splits s USING (device_id) JOIN label_dict d USING (label_id)
)"""

BRAND_ONE_HOT_SQL = f"WITH {_SPLITS_SQL}\nSELECT split, device_id, code, value FROM brand_block"
MODEL_ONE_HOT_SQL = f"WITH {_SPLITS_SQL}\nSELECT split, device_id, code, value FROM model_block"
APP_BAG_BLOCK_SQL = f"WITH {_SPLITS_SQL}\nSELECT split, device_id, code, value FROM app_block"
LABEL_BAG_BLOCK_SQL = f"WITH {_SPLITS_SQL}\nSELECT split, device_id, code, value FROM label_block"

DEVICE_FEATURE_MATRIX_SQL = f"""WITH {_SPLITS_SQL},
widths AS (
  SELECT (SELECT COUNT(*) FROM brand_dict) AS wb, (SELECT COUNT(*) FROM model_dict) AS wm,
         (SELECT COUNT(*) FROM app_dict) AS wa
),
entries AS (
  SELECT split, device_id, code AS idx, value FROM brand_block
  UNION ALL SELECT split, device_id, code + (SELECT wb FROM widths), value FROM model_block
  UNION ALL SELECT split, device_id, code + (SELECT wb + wm FROM widths), value FROM app_block
  UNION ALL SELECT split, device_id, code + (SELECT wb + wm + wa FROM widths), value FROM label_block
),
vectors AS (
  SELECT split, device_id, list(idx::INTEGER ORDER BY idx) AS indices, list(value ORDER BY idx) AS "values"
  FROM entries GROUP BY split, device_id
)
SELECT s.split, s.device_id, s.row_id, g.code AS label,
       coalesce(v.indices, []::INTEGER[]) AS indices, coalesce(v."values", []::DOUBLE[]) AS "values"
FROM splits s
LEFT JOIN group_dict g USING ("group")
LEFT JOIN vectors v ON v.split = s.split AND v.device_id = s.device_id
"""

BLOCK_SHAPES_SQL = f"""WITH {_SPLITS_SQL},
layout AS (
  SELECT 'brand' AS block, (SELECT COUNT(*) FROM brand_dict)::INTEGER AS width
  UNION ALL SELECT 'model', (SELECT COUNT(*) FROM model_dict)::INTEGER
  UNION ALL SELECT 'app', (SELECT COUNT(*) FROM app_dict)::INTEGER
  UNION ALL SELECT 'label', (SELECT COUNT(*) FROM label_dict)::INTEGER
),
placed AS (
  SELECT block, width,
         (coalesce(SUM(width) OVER (ORDER BY CASE block WHEN 'brand' THEN 0 WHEN 'model' THEN 1
                                                          WHEN 'app' THEN 2 ELSE 3 END
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::INTEGER AS "offset"
  FROM layout
  UNION ALL SELECT 'all', (SELECT SUM(width) FROM layout)::INTEGER, 0
),
nnz AS (
  SELECT split, 'brand' AS block, COUNT(*) AS nonzeros FROM brand_block GROUP BY split
  UNION ALL SELECT split, 'model', COUNT(*) FROM model_block GROUP BY split
  UNION ALL SELECT split, 'app', COUNT(*) FROM app_block GROUP BY split
  UNION ALL SELECT split, 'label', COUNT(*) FROM label_block GROUP BY split
),
rows AS (SELECT split, COUNT(*) AS rows FROM splits GROUP BY split)
SELECT r.split, p.block, r.rows::BIGINT AS rows, p.width, p."offset",
       coalesce(CASE WHEN p.block = 'all' THEN (SELECT SUM(nonzeros) FROM nnz WHERE nnz.split = r.split)
                     ELSE (SELECT nonzeros FROM nnz WHERE nnz.split = r.split AND nnz.block = p.block) END,
                0)::BIGINT AS nonzeros
FROM rows r, placed p
"""


def libsvm_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each split of the feature matrix as LibSVM and read it back with the full width.

    Lines carry no device id; each line's 0-based position within its split is
    its row_id, which joins it back to the device.  The result should hold the
    written indices and values exactly.
    """
    from eventlearn.session import fresh_work_path
    from eventlearn.sources.formats import read_libsvm, write_libsvm

    t = Tables(spark, data_dir)
    features, dicts = build_feature_matrix(t)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    out = fresh_work_path(spark, "libsvm")
    parts = []
    for split in ("train", "test"):
        rows = features.where(F.col("split") == split)
        write_libsvm(rows, f"{out}/{split}", dicts.width)
        back = read_libsvm(spark, f"{out}/{split}", dicts.width)
        parts.append(back.join(rows.select("row_id", "device_id"), "row_id").select(
            F.lit(split).alias("split"), "row_id", "device_id", F.col("label").cast("double").alias("label"),
            F.col("width").cast("int").alias("width"), "indices", "values"))
    return parts[0].unionByName(parts[1])
