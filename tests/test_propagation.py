"""Group shares spread through shared apps agree with a direct computation."""

import os

import pandas as pd
import pytest

from eventlearn.plans import propagation
from oracle import duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_propagation_matches_direct_computation(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = {r["device_id"]: r for r in propagation.group_label_propagation(spark, data_dir).collect()}
    owners = duckdb_frame("SELECT DISTINCT event_id, device_id FROM device_events", data_dir)
    uses = duckdb_frame("SELECT DISTINCT event_id, app_id FROM app_events", data_dir)
    device_apps = uses.merge(owners, on="event_id")[["device_id", "app_id"]].drop_duplicates()
    train = duckdb_frame('SELECT device_id, "group" FROM gender_age_train WHERE "group" IS NOT NULL', data_dir)
    groups = sorted(train["group"].unique())
    code = {g: i for i, g in enumerate(groups)}
    labelled = train.assign(code=train["group"].map(code))[["device_id", "code"]].drop_duplicates()
    labelled = labelled[labelled["device_id"].notna()]
    by_app = device_apps.merge(labelled, on="device_id")
    shares = {}
    for app, rows in by_app.groupby("app_id"):
        counts = rows["code"].value_counts()
        shares[app] = [counts.get(c, 0) / len(rows) for c in range(len(groups))]
    prior_counts = labelled["code"].value_counts()
    prior = [prior_counts.get(c, 0) / len(labelled) for c in range(len(groups))]
    tests = duckdb_frame("SELECT DISTINCT device_id FROM gender_age_test WHERE device_id IS NOT NULL", data_dir)
    assert set(got) == set(tests["device_id"])
    for device in tests["device_id"]:
        apps = device_apps[device_apps["device_id"] == device]["app_id"].tolist()
        known = [a for a in apps if a in shares]
        want = ([sum(shares[a][c] for a in known) / len(known) for c in range(len(groups))]
                if known else prior)
        row = got[device]
        assert row["apps"] == len(apps)
        assert row["labelled_apps"] == len(known)
        assert max(abs(x - y) for x, y in zip(row["probability"], want)) < 1e-9
        assert not pd.isna(sum(row["probability"]))
