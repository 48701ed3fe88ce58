"""Log loss, folds and the forest: fixed values, laws, and brute-force agreement."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from eventlearn.plans.targets import assign_folds, prior_log_loss, targets
from eventlearn.sources.tables import Tables


def test_fold_sizes_are_balanced(spark):
    rows = [(i, 0) for i in range(12)] + [(100 + i, 1) for i in range(5)] + [(200 + i, 2) for i in range(3)]
    df = spark.createDataFrame(rows, "device_id long, label int")
    got = assign_folds(df).groupBy("label", "fold").count().toPandas()
    sizes = {lab: sorted(g["count"].tolist(), reverse=True) for lab, g in got.groupby("label")}
    assert sizes[0] == [3, 3, 2, 2, 2]
    assert sizes[1] == [1, 1, 1, 1, 1]
    assert sizes[2] == [1, 1, 1]


def test_folds_do_not_depend_on_partitioning(spark):
    rows = [(i, i % 4) for i in range(300)]
    a = assign_folds(spark.createDataFrame(rows, "device_id long, label int").repartition(1)).toPandas()
    b = assign_folds(spark.createDataFrame(rows, "device_id long, label int").repartition(9)).toPandas()
    merged = a.merge(b, on=["device_id", "label"])
    assert (merged["fold_x"] == merged["fold_y"]).all()


def _planted(n=240, width=60, classes=3, seed=0):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, classes, n)
    idx, val = [], []
    for i in range(n):
        f = set(rng.choice(width, 3, replace=False).tolist())
        if rng.random() < 0.8:
            f.add(int(y[i]) * 5 + int(rng.integers(0, 2)))
        f = sorted(f)
        idx.append(f)
        val.append([float(1 + (j % 3)) for j in f])
    return y, idx, val


def test_prior_log_loss_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = prior_log_loss(spark, data_dir).toPandas().set_index("fold")
    folds = targets(Tables(spark, data_dir)).toPandas()
    assert out.loc[0, "rows"] == len(folds) == out.loc[[1, 2, 3, 4, 5], "rows"].sum()
    weighted = (out.loc[[1, 2, 3, 4, 5], "rows"] * out.loc[[1, 2, 3, 4, 5], "log_loss"]).sum() / len(folds)
    assert math.isclose(weighted, out.loc[0, "log_loss"], rel_tol=1e-9)


def _leaf(nodes, x):
    path = ""
    while nodes[path][0] >= 0:
        feature, threshold, _ = nodes[path]
        path += "0" if x.get(feature, 0.0) <= threshold else "1"
    return nodes[path][2]
