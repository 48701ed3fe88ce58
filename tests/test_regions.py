"""Device regions agree with nearest-centre assignment done by hand."""

import os

import numpy as np

from eventlearn.plans import regions
from eventlearn.sources.tables import Tables
from oracle import duckdb_frame


def test_main_region_matches_nearest_centre_count(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    located = regions.located_reports(Tables(spark, data_dir).events)
    model = regions.fit_regions(located, k=4)
    got = {r["device_id"]: r for r in regions.device_regions(located, model).collect()}
    centres = np.array([c for c in model.clusterCenters()])
    frame = duckdb_frame(
        "SELECT DISTINCT ON (event_id) event_id, device_id, longitude, latitude FROM device_events "
        "WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)", data_dir)
    points = frame[["longitude", "latitude"]].to_numpy()
    frame["region"] = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert set(got) == set(frame["device_id"])
    for device, rows in frame.groupby("device_id"):
        counts = rows["region"].value_counts()
        top = counts.max()
        want_region = min(r for r, n in counts.items() if n == top)
        row = got[device]
        assert (row["region"], row["region_reports"], row["located_reports"]) == (want_region, top, len(rows))
        assert abs(row["region_share"] - top / len(rows)) < 1e-12
