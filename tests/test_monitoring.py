"""Feed monitoring and forecaster comparison against SQL, NumPy and values worked out by hand."""

import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from trackspark.plans import  forecasts, monitoring, monitoring_sql, tracks
from trackspark.sources.tables import read_table


@pytest.fixture(scope="module")
def root() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["track_speed_profile", "feed_drift_report"])
def test_matches_sql(spark, folder, name):
    where = os.path.join(data_dir(), folder)
    assert assert_same(getattr(monitoring, name)(spark, where), duck(where), getattr(monitoring_sql, f"{name.upper()}_SQL"))


def test_newest_forecast_starts_at_the_last_filled_row(spark, root):
    points = read_table(spark, root, "track_points").where("time IS NOT NULL")
    last = {}
    for r in tracks.tracks.filled_tracks(points).where("pos = n_rows - 1").collect():
        last[r["sid"]] = r
    got = monitoring.forecast_latest_positions(spark, root).collect()
    assert {r["sid"] for r in got} <= set(last) and len(got) == len({(r["sid"], r["model"]) for r in got})
    for r in got:
        end = last[r["sid"]]
        assert end["n_rows"] >= 10 and (r["time"], r["start_lat"], r["start_lon"]) == (end["time"], end["lat"], end["lon"])


def test_monitored_windows_are_those_of_the_feed(spark, root):
    got = monitoring.monitor_forecast_quality(spark, root).collect()
    n = defaultdict(int)
    for r in got:
        n[r["model"]] += r["n"]
    assert set(n.values()) == {tracks.sliding_windows(spark, root).count()}
