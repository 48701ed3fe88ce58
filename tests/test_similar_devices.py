"""Similar devices against a comparison of all pairs."""

import os
import random
from itertools import combinations

from eventlearn.plans.similar_devices import approx_device_app_similarity, similar_devices


def brute_force(used, least=0.8):
    sets = {}
    for device, app in used:
        sets.setdefault(device, set()).add(app)
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2)
            if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}, sets


def check(got, used):
    expected, sets = brute_force(used)
    first = {}  # the smallest device of every set
    for device in sorted(sets):
        first.setdefault(frozenset(sets[device]), device)
    wanted = {(a, b): s for (a, b), s in expected.items()
              if first[frozenset(sets[a])] == a and (s == 1 or first[frozenset(sets[b])] == b)}
    assert len(got) == len(set(got)) and set(got) <= set(wanted)
    assert all(abs(got[pair] - wanted[pair]) < 1e-12 for pair in got)
    assert {p for p, s in wanted.items() if s == 1} <= set(got)
    assert len(got) >= 0.9 * len(wanted)
    return wanted


def test_families_of_devices(spark):
    rng, used = random.Random(5), []
    for family in range(60):
        base = rng.sample(range(4_000), rng.choice([1, 4, 5, 12, 40]))
        for member in range(8):
            lost = rng.sample(base, rng.randrange(2)) if len(base) > 3 else []
            apps = set(base) - set(lost) | set(rng.sample(range(4_000), rng.randrange(3)))
            used += [(family * 8 + member, app) for app in apps]
    got = similar_devices(spark.createDataFrame(used, "device_id long, app_id long"))
    assert len(check({(r[0], r[1]): r[2] for r in got.collect()}, used)) > 200


def test_no_usage(spark):
    assert similar_devices(spark.createDataFrame([], "device_id long, app_id long")).count() == 0


def test_devices_of_the_usage_log(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    usage = (spark.read.parquet(f"{data_dir}/app_events.parquet")
             .join(spark.read.parquet(f"{data_dir}/device_events.parquet"), "event_id").select("device_id", "app_id").distinct())
    got = approx_device_app_similarity(spark, data_dir).collect()
    check({(r[0], r[1]): r[2] for r in got}, [tuple(r) for r in usage.collect()])
