"""Case studies, exports, aligned forecasts and store jobs checked against plain Python."""

import json
import math
import os
import tempfile

import numpy as np
import pytest

from tests.conftest import data_dir
from trackspark.plans import forecasts, profile, store


def _root(folder="sf0.01"):
    return os.path.join(data_dir(), folder)


def _valid_ids(spark, root):
    return {r["window_id"]: r for r in forecasts.valid(spark, root).collect()}


def test_case_studies_status_and_model_choice(spark):
    root = _root()
    reqs = spark.read.parquet(os.path.join(root, "case_requests.parquet")).collect()
    windows = {r["window_id"]: r for r in spark.read.parquet(os.path.join(root, "window_samples.parquet")).collect()}
    valid = _valid_ids(spark, root)
    usable = {r["model"] for r in forecasts.validate_model_store(spark, root).collect() if r["reason"] == "ok"}
    by_key = {m.strip().lower(): m for m in usable}
    got = {r["request_id"]: r for r in forecasts.forecast_case_studies(spark, root).collect()}
    assert set(got) == {r["request_id"] for r in reqs}
    for r in reqs:
        g = got[r["request_id"]]
        wid = r["window_id"]
        want = "unknown" if wid is None or wid not in windows else ("ok" if wid in valid else "invalid")
        assert g["status"] == want
        if want != "ok":
            assert g["predictions"] is None and g["history_lat"] is None and g["true_lat"] is None
            continue
        asked = {by_key[m.strip().lower()] for m in r["models"] if m.strip().lower() in by_key}
        if not r["models"]:
            asked = usable
        assert set(g["predictions"]) == asked
        assert len(g["history_lat"]) == 10 and g["start_lat"] == valid[wid]["last_lat"]


def test_forecast_json_records(spark):
    root = _root()
    out = tempfile.mkdtemp(prefix="json-")
    recs = forecasts.export_forecast_json(spark, root, out).collect()
    truth = {r["window_id"]: r for r in store.next_position_truth(spark, root).collect()}
    tests = {w for w, r in _valid_ids(spark, root).items() if r["split"] == "test"}
    assert {r["window_id"] for r in recs} == tests
    for r in recs[:50]:
        rec = json.loads(r["record"])
        assert len(rec["history"]) == 10 and all(len(p) == 2 for p in rec["history"])
        assert np.allclose(rec["truth"], [truth[r["window_id"]]["true_lat"], truth[r["window_id"]]["true_lon"]])
        assert set(rec["predictions"]) == {"standard", "gated"}


def test_case_geometry_features(spark):
    root = _root()
    cases = [c for c in forecasts.forecast_case_studies(spark, root).collect() if c["status"] == "ok"]
    feats = forecasts.export_case_geometry(spark, root).collect()
    for c in cases:
        mine = [f for f in feats if f["request_id"] == c["request_id"]]
        kinds = sorted((f["kind"], f["model"] or "") for f in mine)
        preds = sorted(c["predictions"])
        want = sorted([("history", ""), ("start", ""), ("truth", ""), ("segment", "truth")]
                      + [("prediction", m) for m in preds] + [("segment", m) for m in preds])
        assert kinds == want
        start = json.loads([f for f in mine if f["kind"] == "start"][0]["geometry"])
        assert start["coordinates"] == [c["start_lon"], c["start_lat"]]


def test_aligned_forecasts_and_scaled_loss(spark):
    root = _root()
    aligned = {r["window_id"]: r for r in forecasts.align_model_forecasts(spark, root).collect()}
    standard = {r["window_id"]: r for r in forecasts.score_standard_lstm(spark, root).collect()}
    for wid, r in aligned.items():
        assert r["standard_lat"] == pytest.approx(standard[wid]["pred_lat"])
    loss = {(r["model"], r["split"]): r for r in forecasts.scaled_loss(spark, root).collect()}
    valid = _valid_ids(spark, root)
    for split in ("train", "val", "test"):
        d = [(standard[w], valid[w]) for w in standard if valid[w]["split"] == split]
        if not d:
            continue
        sq = np.mean([((s["out_lat"] - v["y"][0]) ** 2 + (s["out_lon"] - v["y"][1]) ** 2) / 2 for s, v in d])
        assert loss[("standard", split)]["n"] == len(d) and loss[("standard", split)]["mse"] == pytest.approx(sq)


def test_track_geojson(spark):
    root = _root("odd")
    rows = spark.read.parquet(os.path.join(root, "track_points.parquet")).dropDuplicates(["obs_id"]).collect()
    keep = [r for r in rows if r["time"] is not None and r["lat"] is not None and math.isfinite(r["lat"])
            and -90 <= r["lat"] <= 90 and r["lon"] is not None and math.isfinite(r["lon"]) and -180 <= r["lon"] <= 180]
    want = {}
    for r in sorted(keep, key=lambda r: (r["time"], r["obs_id"])):
        want.setdefault(r["sid"], []).append([r["lon"], r["lat"]])
    got = profile.export_track_geojson(spark, root, tempfile.mkdtemp(prefix="geo-")).collect()
    assert {r["sid"] for r in got} == set(want)
    for r in got:
        f = json.loads(r["feature"])
        assert f["geometry"]["coordinates"] == want[r["sid"]] and f["properties"]["points"] == r["points"]


def test_store_reads_and_dedupe(spark):
    root = _root("odd")
    distinct = spark.read.parquet(os.path.join(root, "window_samples.parquet")).select("window_id").distinct().count()
    first = store.dedupe_window_store(spark, root, tempfile.mkdtemp(prefix="dedupe-"))
    assert first.count() == distinct
    assert store.load_window_split(spark, root, ("test",)).where("split <> 'test'").count() == 0
    from trackspark.sources.store import load_window_split
    with pytest.raises(ValueError, match="last_lat"):
        load_window_split(spark.read.parquet(os.path.join(root, "window_samples.parquet")).drop("last_lat"))


def test_column_summary(spark):
    root = _root("odd")
    pts = spark.read.parquet(os.path.join(root, "track_points.parquet"))
    rows = pts.collect()
    got = profile.column_summary(spark, root).collect()
    assert [r["column"] for r in got] == pts.columns and [r["position"] for r in got] == list(range(len(pts.columns)))
    for r in got:
        present = sum(1 for x in rows if x[r["column"]] is not None
                      and not (isinstance(x[r["column"]], float) and math.isnan(x[r["column"]])))
        assert r["present"] == present and r["rows"] == len(rows)


def _haversine(a_lat, a_lon, b_lat, b_lon, r=6371.0):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, max(0.0, a))))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_by_lead_distance_matches_plain_python(spark, folder):
    root = _root(folder)
    band = 100.0
    scaler = {(r["role"], r["name"]): r for r in spark.read.parquet(os.path.join(root, "scaler_stats.parquet")).collect()}
    names = spark.read.parquet(os.path.join(root, "store_meta.parquet")).first()["feature_names"]
    i_lat, i_lon = names.index("num__lat"), names.index("num__lon")

    def unscale(v, name):
        lo, hi = scaler[("x", name)]["lo"], scaler[("x", name)]["hi"]
        return float(v) * ((hi - lo) or 1.0) + lo

    groups = {}
    for r in forecasts.test_errors(spark, root).collect():
        lat = [unscale(step[i_lat], "lat") for step in r["x"]]
        lon = [unscale(step[i_lon], "lon") for step in r["x"]]
        moved = sum(_haversine(lat[i], lon[i], lat[i + 1], lon[i + 1]) for i in range(len(lat) - 1))
        groups.setdefault((r["model"], math.floor(moved / band)), []).append(r["err_km"])
    got = {(r["model"], r["moved_lo_km"]): r
           for r in forecasts.error_by_lead_distance(spark, root, band_km=band).collect()}
    assert len(got) == len(groups)
    for (model, b), errs in groups.items():
        g = got[(model, b * band)]
        assert g["moved_hi_km"] == (b + 1) * band and g["n"] == len(errs)
        assert math.isclose(g["mae_km"], sum(errs) / len(errs), rel_tol=1e-9)
        base = groups.get(("persistence", b))
        want_base = sum(base) / len(base)
        assert math.isclose(g["baseline_mae_km"], want_base, rel_tol=1e-9)
        if want_base > 0:
            assert math.isclose(g["skill"], 1 - g["mae_km"] / want_base, rel_tol=1e-9, abs_tol=1e-12)
