"""App vectors: apps of the same devices lie close together, and runs agree."""

import os
import random

import numpy as np

from eventlearn.plans.app_vectors import app_label_embedding, app_vectors


def _vectors(df):
    return {r["app_id"]: np.array(r["vector"]) for r in df.collect()}


def test_apps_of_one_circle_of_devices_lie_together(spark):
    """Made-up devices of five circles; each uses half of its circle's ten apps and one of any."""
    rng, rows = random.Random(3), []
    for device in range(300):
        apps = {device % 5 * 10 + a for a in rng.sample(range(10), 5)} | {rng.randrange(50)}
        rows += [(device, app, 1.0) for app in apps]
    counts = spark.createDataFrame([*rows, (1, 99, 1.0)], "device_id long, app_id long, weight double")
    vectors = _vectors(app_vectors(counts, dimensions=5))
    assert sorted(vectors) == list(range(50))  # one device isn't enough for app 99
    assert all(abs(np.linalg.norm(v) - 1) < 1e-6 for v in vectors.values())
    near = [vectors[a] @ vectors[b] for a in range(50) for b in range(a) if a // 10 == b // 10]
    far = [vectors[a] @ vectors[b] for a in range(50) for b in range(a) if a // 10 != b // 10]
    assert np.mean(near) > 0.8 and np.mean(far) < 0.3
    again = _vectors(app_vectors(counts, dimensions=5))
    assert max(np.abs(vectors[a] - again[a]).max() for a in vectors) < 1e-3


def test_no_usage(spark):
    assert app_vectors(spark.createDataFrame([], "device_id long, app_id long, weight double")).count() == 0


def test_usage_log(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = app_label_embedding(spark, data_dir).collect()
    assert rows and all(r["devices"] >= 3 and len(r["vector"]) == 16 for r in rows)


def test_counts_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(d, a, 1.0) for d in range(12) for a in range(4)],
                                 "device_id long, app_id long, weight double")
    assert app_vectors(rows.mapInArrow(counted, rows.schema), dimensions=2).count() == 4
    assert computed.value == 48
