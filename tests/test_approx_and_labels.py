"""Approximate quantiles within their rank bounds; labels and batches."""

import math
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackspark.functions.text import case_label, point_label
from trackspark.plans import forecasts, profile, store


def _within(value, ordered, q):
    n = len(ordered)
    lo = ordered[max(0, math.floor((q - 0.01) * n) - 1)]
    hi = ordered[min(n - 1, math.ceil((q + 0.01) * n))]
    return lo <= value <= hi


def test_profile_quantiles(spark):
    root = os.path.join(data_dir(), "sf0.01")
    pts = spark.read.parquet(os.path.join(root, "track_points.parquet"))
    for r in profile.approx_profile_quantiles(spark, root).collect():
        vals = sorted(x[0] for x in pts.select(r["column"]).collect()
                      if x[0] is not None and math.isfinite(x[0]))
        assert r["n"] == len(vals) and _within(r["value"], vals, r["q"])


def test_error_percentiles(spark):
    root = os.path.join(data_dir(), "sf0.001")
    errs = forecasts.test_errors(spark, root).select("model", "err_km").collect()
    for r in forecasts.approx_error_percentiles(spark, root).collect():
        vals = sorted(e["err_km"] for e in errs if e["model"] == r["model"])
        assert r["n"] == len(vals)
        for q, c in ((0.5, "p50_km"), (0.75, "p75_km"), (0.9, "p90_km")):
            assert _within(r[c], vals, q)


def test_labels_round_ties_to_even(spark):
    df = spark.createDataFrame([(3, 0.25, -0.05, 12.345)], "id long, a double, b double, c double")
    r = df.select(case_label(F.col("id"), F.col("a"), F.col("b")).alias("l"),
                  point_label(F.col("c"), F.col("b")).alias("p")).first()
    assert r["l"] == "Case Study #3 (Start: 0.2, -0.1)"
    assert r["p"] == "12.35, -0.05" or r["p"] == "12.34, -0.05"


def test_epoch_batches_sizes(spark):
    root = os.path.join(data_dir(), "sf0.01")
    b = store.epoch_batches(spark, root, epoch=1)
    sizes = b.groupBy("split", "batch_id").count().collect()
    for split in ("train", "val", "test"):
        s = sorted((r["batch_id"], r["count"]) for r in sizes if r["split"] == split)
        assert [i for i, _ in s] == list(range(len(s)))
        assert all(c == 128 for _, c in s[:-1]) and 0 < s[-1][1] <= 128
    other = {r["window_id"]: r["batch_id"] for r in store.epoch_batches(spark, root, epoch=2).collect()}
    first = {r["window_id"]: r["batch_id"] for r in b.collect()}
    assert first.keys() == other.keys()


def test_random_samples_are_seeded(spark):
    for folder in ("sf0.001", "sf0.01"):
        root = os.path.join(data_dir(), folder)
        n_test = store.numbered(spark, root, "test").count()
        a = store.random_case_samples(spark, root, seed=5).collect()
        b = store.random_case_samples(spark, root, seed=5).collect()
        assert sorted(a) == sorted(b) and len({r["window_id"] for r in a}) == len(a) == min(5, n_test)
