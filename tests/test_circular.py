"""Circular longitudes against a plain walk along each track."""

import os
from dataclasses import replace

import pytest

from trackspark.functions.geo import wrap_longitude
from trackspark.operators import clean, tracks

from pyspark.sql import functions as F

SCHEMA = "obs_id long, sid string, time timestamp_ntz, lat double, lon double, wind double, pres double, dist2land double, basin string"


def plain_track(lons):
    """Moves every valid longitude next to the one before, then fills gaps between neighbours."""
    moved, last = [], None
    for v in lons:
        if v is not None and last is not None:
            v = min((v + 360 * k for k in range(-9, 10)), key=lambda c: (abs(c - last), c))
        last = last if v is None else v
        moved.append(v)
    known = [i for i, v in enumerate(moved) if v is not None]
    for i, v in enumerate(moved):
        if v is None and known:
            a, b = max((k for k in known if k < i), default=None), min((k for k in known if k > i), default=None)
            moved[i] = moved[b] if a is None else moved[a] if b is None else moved[a] + (moved[b] - moved[a]) * (i - a) / (b - a)
    return moved


def test_positions_are_wrapped(spark):
    got = spark.createDataFrame([(180.0,), (-180.0,), (541.0,), (-179.5,), (None,)], "v double").select(wrap_longitude(F.col("v"))).collect()
    assert [r[0] for r in got] == [-180.0, -180.0, -179.0, -179.5, None]
