"""Dictionaries: value -> dense code, fitted once and shared by both splits.

Codes follow each value's natural order (numbers numerically, strings by
code point), never text order of numbers, and never the order values were
seen.  Each dictionary has its own population:

* group: training rows only; the code fixes the probability column order;
* brand and model: every device's first phone row, in a split or not; a model
  name under two brands is one code;
* app: every app of the usage log, including rows whose report is lost;
* label: labels of app-label rows whose app occurs in the usage log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators.ordering import dense_codes, first_rows
from eventlearn.plans.usage import observed_item_tags
from eventlearn.sources.tables import Tables


def phone_first_rows(phone_with_position: DataFrame) -> DataFrame:
    """Each device's first phone row in stored order, taken whole."""
    return first_rows(phone_with_position, ["device_id"], "position", ["phone_brand", "device_model"])


def brand_codes(first_phone_rows: DataFrame) -> DataFrame:
    return dense_codes(first_phone_rows, "phone_brand")


def model_codes(first_phone_rows: DataFrame) -> DataFrame:
    return dense_codes(first_phone_rows, "device_model")


def app_codes(app_events: DataFrame) -> DataFrame:
    return dense_codes(app_events, "app_id")


def label_codes(app_labels: DataFrame, app_events: DataFrame) -> DataFrame:
    return dense_codes(observed_item_tags(app_labels, app_events), "label_id")


def group_codes(train: DataFrame) -> DataFrame:
    return dense_codes(train, "group")


# ---- jobs -------------------------------------------------------------------

def phone_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One phone row per device: the first in stored order, later rows dropped."""
    t = Tables(spark, data_dir)
    return phone_first_rows(t.get("phone_brand_device_model", with_position=True)).select(
        "device_id", "phone_brand", "device_model", "position")


_PHONE_FIRST = """
phone_pos AS (SELECT *, row_number() OVER () - 1 AS position FROM phone_brand_device_model),
phone_first AS (
  SELECT device_id, phone_brand, device_model, position FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY position) AS k FROM phone_pos
  ) WHERE k = 1
)"""

PHONE_FIRST_ROW_SQL = f"""
WITH {_PHONE_FIRST}
SELECT device_id, phone_brand, device_model, position::BIGINT AS position FROM phone_first
"""


def brand_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone brand -> code over every device's first phone row."""
    t = Tables(spark, data_dir)
    return brand_codes(phone_first_rows(t.get("phone_brand_device_model", with_position=True)))


BRAND_DICTIONARY_SQL = f"""
WITH {_PHONE_FIRST}
SELECT phone_brand, (dense_rank() OVER (ORDER BY phone_brand) - 1)::INTEGER AS code
FROM (SELECT DISTINCT phone_brand FROM phone_first WHERE phone_brand IS NOT NULL)
"""


def model_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device model name -> code, brand ignored, with the devices carrying it."""
    t = Tables(spark, data_dir)
    first = phone_first_rows(t.get("phone_brand_device_model", with_position=True))
    codes = model_codes(first)
    devices = first.where(F.col("device_model").isNotNull()).groupBy("device_model").agg(
        F.count(F.lit(1)).alias("devices"))
    return codes.join(devices, "device_model").select("device_model", "code", "devices")


MODEL_DICTIONARY_SQL = f"""
WITH {_PHONE_FIRST}
SELECT device_model,
       (dense_rank() OVER (ORDER BY device_model) - 1)::INTEGER AS code,
       devices
FROM (SELECT device_model, COUNT(*)::BIGINT AS devices FROM phone_first
      WHERE device_model IS NOT NULL GROUP BY device_model)
"""


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """App -> code over the whole usage log, with its usage rows."""
    t = Tables(spark, data_dir)
    codes = app_codes(t.app_events)
    rows = t.app_events.groupBy("app_id").agg(F.count(F.lit(1)).alias("rows"))
    return codes.join(rows, "app_id").select("app_id", "code", "rows")


APP_DICTIONARY_SQL = """
SELECT app_id, (row_number() OVER (ORDER BY app_id) - 1)::INTEGER AS code, rows
FROM (SELECT app_id, COUNT(*)::BIGINT AS rows FROM app_events GROUP BY app_id)
"""


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of a used app -> code, with the used apps carrying it."""
    t = Tables(spark, data_dir)
    observed = observed_item_tags(t.app_labels, t.app_events)
    codes = dense_codes(observed, "label_id")
    apps = observed.groupBy("label_id").agg(F.countDistinct("app_id").alias("apps"))
    return codes.join(apps, "label_id").select("label_id", "code", "apps")


LABEL_DICTIONARY_SQL = """
SELECT label_id, (row_number() OVER (ORDER BY label_id) - 1)::INTEGER AS code, apps
FROM (SELECT label_id, COUNT(DISTINCT app_id)::BIGINT AS apps FROM app_labels
      WHERE app_id IN (SELECT app_id FROM app_events) GROUP BY label_id)
"""


def group_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training group -> class code, with its training rows."""
    t = Tables(spark, data_dir)
    codes = group_codes(t.train)
    devices = t.train.groupBy("group").agg(F.count(F.lit(1)).alias("devices"))
    return codes.join(devices, "group").select("group", "code", "devices")


GROUP_DICTIONARY_SQL = """
SELECT "group", (row_number() OVER (ORDER BY "group") - 1)::INTEGER AS code, devices
FROM (SELECT "group", COUNT(*)::BIGINT AS devices FROM gender_age_train GROUP BY "group")
"""
