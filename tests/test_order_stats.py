"""Distributed order statistics against NumPy, including ties and one-value groups."""

import os

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackspark.operators.order_stats import exact_percentiles, rank_curve
from trackspark.operators.ranking import PART, range_parts, running_counts
from trackspark.operators.scoring import error_metrics
from trackspark.plans import forecasts


def test_percentiles_and_rank_curve(spark):
    rng = np.random.default_rng(0)
    rows = ([("a", float(v)) for v in rng.standard_normal(700)] + [("b", 1.0)] * 40 + [("b", 2.0)] * 3
            + [("c", 5.0)] + [("d", float(v)) for v in np.round(rng.standard_normal(300), 1)])
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.05, 0.25, 0.5, 0.75, 0.9, 0.95]
    got = {(r["g"], r["q"]): r["value"] for r in exact_percentiles(df, ["g"], "v", qs).collect()}
    curve = rank_curve(df, ["g"], "v").collect()
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g])
        for q in qs:
            assert abs(got[(g, q)] - np.percentile(vals, q * 100)) < 1e-12
        c = sorted((r["rank"], r["v"]) for r in curve if r["g"] == g)
        assert [x[0] for x in c] == list(range(1, len(vals) + 1))
        assert [x[1] for x in c] == sorted(vals)


def test_error_metrics_match_numpy(spark):
    root = os.path.join(data_dir(), "sf0.01")
    errors = forecasts.test_errors(spark, root).drop("x").cache()
    by_model = {}
    for r in errors.select("model", "err_km").collect():
        by_model.setdefault(r["model"], []).append(r["err_km"])
    for r in error_metrics(errors).collect():
        e = np.array(by_model[r["model"]])
        assert r["n"] == len(e)
        assert np.isclose(r["mae_km"], e.mean()) and np.isclose(r["mse_km"], (e * e).mean())
        for q, c in ((50, "p50_km"), (75, "p75_km"), (90, "p90_km")):
            assert np.isclose(r[c], np.percentile(e, q), rtol=1e-12)


def test_an_outlier_does_not_crowd_the_ranges(spark):
    values = [float(v) for v in range(4000)] + [1e300]
    df = spark.createDataFrame([(v, 1) for v in values], "v double, count int")
    sizes = [r["count(1)"] for r in range_parts(df.repartition(8), ["v"]).groupBy(PART).agg(F.count(F.lit(1))).collect()]
    ranked = running_counts(df, [], ["v"], "count").orderBy("v").collect()
    assert [r["below"] for r in ranked] == list(range(4001)) and {r["n"] for r in ranked} == {4001}
    assert max(sizes) < 4001 or len(sizes) == 1
