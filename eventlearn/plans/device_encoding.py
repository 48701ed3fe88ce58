"""Encode devices with an encoding that was fitted and saved before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.models.usage_encoder import UsageEncoder, UsageEncoderModel, skipping_unknown
from eventlearn.plans.dictionaries import phone_first_rows
from eventlearn.plans.usage import attach_event_owner
from eventlearn.session import fresh_work_path
from eventlearn.sources.tables import Tables


def device_usage(t: Tables) -> DataFrame:
    """``device_id``, ``phone_brand``, ``device_model`` and ``apps`` of every device with a phone row or usage.

    Usage rows whose report is lost belong to no device: each such app is a row of its own without ``device_id``,
    so that an encoding can learn it.
    """
    owned = attach_event_owner(t.app_events.select("event_id", "app_id"), t.events)
    counts = owned.where("app_id is not null").groupBy("device_id", "app_id").agg(F.count(F.lit(1)).alias("n"))
    labels = t.app_labels.groupBy("app_id").agg(F.sort_array(F.collect_list("label_id")).alias("labels"))
    app = F.struct("app_id", "n", F.coalesce("labels", F.array().cast("array<long>")).alias("labels"))
    lost = F.when(F.col("device_id").isNull(), F.col("app_id"))
    apps = (counts.join(labels, "app_id", "left").groupBy("device_id", lost.alias("lost"))
            .agg(F.collect_list(app).alias("apps")).drop("lost"))
    phones = phone_first_rows(t.get("phone_brand_device_model", with_position=True)).drop("position")
    return phones.join(apps, "device_id", "full").select("device_id", "phone_brand", "device_model", "apps")


def save_training_encoding(t: Tables, path: str) -> None:
    """Fit the encoding on the training devices only and save it."""
    known = device_usage(t).join(t.train.select("device_id"), "device_id", "left_semi")
    UsageEncoder().fit(known).save(path)


def encode_test_devices(t: Tables, path: str) -> DataFrame:
    """The test devices in the saved encoding; what it doesn't know is left out and counted in ``unknown``."""
    model = skipping_unknown(UsageEncoderModel.load(path))
    rows = t.test.select("device_id").join(device_usage(t), "device_id", "left")
    return model.encoded(rows).select("device_id", "indices", "values", "unknown")


def new_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test devices in an encoding that was fitted on the training devices, saved, and loaded again."""
    t = Tables(spark, data_dir)
    path = fresh_work_path(spark, "saved_encodings")
    save_training_encoding(t, path)
    return encode_test_devices(t, path)


NEW_DEVICE_FEATURES_SQL = """
WITH phone_first AS (
  SELECT device_id, first(phone_brand ORDER BY position) AS brand, first(device_model ORDER BY position) AS model
  FROM (SELECT *, row_number() OVER () AS position FROM phone_brand_device_model) GROUP BY device_id),
usage AS (
  SELECT e.device_id, a.app_id, COUNT(*) AS n
  FROM app_events a JOIN (SELECT DISTINCT event_id, device_id FROM device_events) e USING (event_id)
  GROUP BY ALL),
had AS (
  SELECT device_id, 0 AS kind, brand AS text, NULL::BIGINT AS number, 1 AS n FROM phone_first WHERE brand IS NOT NULL
  UNION ALL SELECT device_id, 1, model, NULL, 1 FROM phone_first WHERE model IS NOT NULL
  UNION ALL SELECT device_id, 2, NULL, app_id, n FROM usage),
known AS (SELECT DISTINCT kind, text, number FROM had WHERE device_id IN (SELECT device_id FROM gender_age_train)),
tags AS (SELECT number AS app_id, label_id FROM known JOIN app_labels ON kind = 2 AND app_id = number),
places AS (
  SELECT *, (row_number() OVER (ORDER BY kind, number NULLS FIRST, text) - 1)::INTEGER AS place
  FROM (SELECT * FROM known UNION ALL SELECT DISTINCT 3, NULL, label_id FROM tags WHERE label_id IS NOT NULL)),
devices AS (SELECT device_id FROM gender_age_test),
entries AS (
  SELECT device_id, place, n FROM had JOIN places
    ON had.kind = places.kind AND had.text IS NOT DISTINCT FROM places.text AND had.number IS NOT DISTINCT FROM places.number
  UNION ALL
  SELECT device_id, place, COUNT(*) FROM usage JOIN tags USING (app_id) JOIN places ON kind = 3 AND number = label_id
  GROUP BY ALL),
vectors AS (
  SELECT device_id, list(place ORDER BY place) AS indices, list(log2(1 + n) ORDER BY place) AS "values" FROM entries GROUP BY device_id),
strange AS (
  SELECT device_id, COUNT(*) AS unknown FROM had
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = had.kind AND k.text IS NOT DISTINCT FROM had.text
                    AND k.number IS NOT DISTINCT FROM had.number)
  GROUP BY device_id)
SELECT device_id, coalesce(indices, []::INTEGER[]) AS indices, coalesce("values", []::DOUBLE[]) AS "values",
       coalesce(unknown, 0)::BIGINT AS unknown
FROM devices LEFT JOIN vectors USING (device_id) LEFT JOIN strange USING (device_id)
"""
