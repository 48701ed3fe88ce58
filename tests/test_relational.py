"""Jobs with reference SQL: results must equal DuckDB's on the same files.

Run on the smallest scale and on the copy with nulls, repeated rows and
repeated keys, where orphans, copies and conflicts actually occur.
"""

import os

import pytest
from pyspark.sql import functions as F

from eventlearn.plans import  usage
from eventlearn.plans.usage import observed_item_tags
from oracle import assert_same_rows, duckdb_frame


def test_observed_labels_reduce_the_usage_log_before_it_moves(spark):
    usage = spark.range(0, 5000, 1, 4).select((F.col("id") % 3).alias("app_id"))
    labels = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (5, 9)], "app_id long, label_id long")
    observed = observed_item_tags(labels, usage)
    assert sorted(map(tuple, observed.collect())) == [(1, 7), (1, 7), (2, 8)]
    plan = observed._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [app_id" in plan[plan.index("Join LeftSemi"):]
