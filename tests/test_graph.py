"""App pairs counted from the apps of each device."""

from collections import Counter
from itertools import combinations

from eventlearn.plans.graph import cousage_pairs


def test_pairs_are_counted_by_spark_alone(spark):
    apps = {d: [a for a in range(1, 30) if (d * a) % 7 < 3] for d in range(40)}
    pairs = spark.createDataFrame([(d, a) for d, used in apps.items() for a in used], "device_id long, app_id long")
    got = cousage_pairs(pairs, min_devices=15)
    # Python workers would hold whole blocks of devices and apps
    assert "Python" not in got._jdf.queryExecution().toString() and "Pandas" not in got._jdf.queryExecution().toString()
    reach = Counter(a for used in apps.values() for a in used)
    shared = Counter(pair for used in apps.values() for pair in combinations(used, 2))
    expected = {(a, b, n, n / (reach[a] + reach[b] - n)) for (a, b), n in shared.items() if n >= 15}
    assert expected and {tuple(r) for r in got.collect()} == expected
