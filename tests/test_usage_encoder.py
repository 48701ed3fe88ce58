"""The saved encoding of device usage, and how dictionaries treat values they don't know."""

import os

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from eventlearn.models.usage_encoder import UsageEncoder, skipping_unknown
from eventlearn.operators.coding import apply_codes
from eventlearn.plans import device_encoding, features
from eventlearn.sources.tables import Tables
from oracle import assert_same_rows, duckdb_frame

USAGE = "device_id long, phone_brand string, device_model string, apps array<struct<app_id: long, n: long, labels: array<long>>>"


def test_codes_fail_on_unknown_values_unless_asked_to_skip_them(spark):
    codes = spark.createDataFrame([("a", 0), ("b", 1)], "brand string, code int")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "c")], "id int, brand string")
    with pytest.raises(Exception, match="no code for brand c"):
        apply_codes(rows, codes, "brand").collect()
    for kept, unknown in [(rows, "skip"), (rows.where("id < 4"), "error")]:
        found = apply_codes(kept, codes, "brand", unknown).select("id", "code").collect()
        assert sorted(map(tuple, found)) == [(1, 0), (2, 1)]
    with pytest.raises(ValueError):
        apply_codes(rows, codes, "brand", "ignore")


def test_encoder_in_a_saved_pipeline(spark, tmp_path):
    known = spark.createDataFrame([(1, "b", "m", [(20, 3, [5, 5]), (3, 1, [])]), (2, "a", None, [(-7, 1, [5, 4])])], USAGE)
    pipeline = Pipeline(stages=[UsageEncoder(outputCol="vector")])
    pipeline.write().overwrite().save(str(tmp_path / "unfitted"))
    Pipeline.load(str(tmp_path / "unfitted")).fit(known).write().save(str(tmp_path / "fitted"))
    model = PipelineModel.load(str(tmp_path / "fitted"))

    # places: brands a, b; model m; apps -7, 3, 20; labels 4, 5
    vectors = {r["device_id"]: r["vector"] for r in model.transform(known).collect()}
    assert vectors[1].size == 8
    assert vectors[1].indices.tolist() == [1, 2, 4, 5, 7]
    assert vectors[1].values == pytest.approx([1, 1, 1, 2, 1.584962500721156])
    assert vectors[2].indices.tolist() == [0, 3, 6, 7]

    new = spark.createDataFrame([(3, "c", "m", [(8, 1, [5]), (20, 1, [5, 5])]), (4, None, None, None)], USAGE)
    with pytest.raises(Exception, match="no code for (phone_brand c|app_id 8)"):
        model.transform(new).collect()
    rows = {r["device_id"]: r for r in skipping_unknown(model.stages[0]).encoded(new).collect()}
    assert (rows[3]["indices"], rows[3]["unknown"]) == ([2, 5, 7], 2)
    assert (rows[4]["indices"], rows[4]["values"], rows[4]["unknown"]) == ([], [], 0)


def test_encoder_without_rows(spark):
    none = spark.createDataFrame([], USAGE)
    model = UsageEncoder().fit(none)
    assert model.width == 0 and model.transform(none).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_encoder_gives_the_feature_matrix(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    t = Tables(spark, data_dir)
    usage = device_encoding.device_usage(t)
    devices = features.split_devices(t).join(usage, "device_id", "left")
    got = UsageEncoder(idCols=["split", "device_id"]).fit(usage).encoded(devices)
    expected = f"SELECT split, device_id, indices, \"values\" FROM ({features.DEVICE_FEATURE_MATRIX_SQL})"
    assert_same_rows(got.select("split", "device_id", "indices", "values"), duckdb_frame(expected, data_dir))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_new_devices(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = device_encoding.new_device_features(spark, data_dir)
    assert_same_rows(got, duckdb_frame(device_encoding.NEW_DEVICE_FEATURES_SQL, data_dir))


def test_training_devices_hold_nothing_unknown(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    usage = device_encoding.device_usage(t).join(t.train.select("device_id"), "device_id", "left_semi")
    assert UsageEncoder().fit(usage).encoded(usage).agg(F.sum("unknown")).first()[0] == 0
