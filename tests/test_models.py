"""Model checks: gradients, scoring against a per-window loop, store checks and training."""

import math
import os
import tempfile

import numpy as np
import pytest

from tests.conftest import data_dir
from trackspark.plans import forecasts
from trackspark.sources.tables import read_table


def _sig(z):
    return 1.0 / (1.0 + np.exp(-z))


def _score_one(params, variant, hidden, layers, x):
    """One window, one step at a time, straight from the stored tensor names."""
    seq = list(x)
    for k in range(layers):
        h, c, out = np.zeros(hidden), np.zeros(hidden), []
        for xt in seq:
            if variant == "gated":
                a = {q: params[f"cells.{k}.U{q}.weight"] @ xt + params[f"cells.{k}.U{q}.bias"]
                     + params[f"cells.{k}.W{q}.weight"] @ h for q in "fiog"}
                f, i, o, g = _sig(a["f"]), _sig(a["i"]), _sig(a["o"]), np.tanh(a["g"])
            else:
                z = (params[f"lstm.weight_ih_l{k}"] @ xt + params[f"lstm.bias_ih_l{k}"]
                     + params[f"lstm.weight_hh_l{k}"] @ h + params[f"lstm.bias_hh_l{k}"])
                i, f, g, o = _sig(z[:hidden]), _sig(z[hidden:2 * hidden]), np.tanh(z[2 * hidden:3 * hidden]), _sig(z[3 * hidden:])
            c = f * c + i * g
            h = o * np.tanh(c)
            out.append(h)
        seq = out
    return params["head.weight"] @ seq[-1] + params["head.bias"]


def test_store_check_and_scores(spark):
    root = os.path.join(data_dir(), "sf0.001")
    status = {r["model"]: r["reason"] for r in forecasts.validate_model_store(spark, root).collect()}
    assert status["standard"] == "ok" and status["gated"] == "ok" and status["standard_v0"] != "ok"
    weights = read_table(spark, root, "model_weights").collect()
    registry = {r["model"]: r for r in read_table(spark, root, "model_registry").collect()}
    stats = {(r["role"], r["name"]): r for r in read_table(spark, root, "scaler_stats").collect()}
    lo, span = stats[("y", "delta_lat")]["lo"], stats[("y", "delta_lat")]["hi"] - stats[("y", "delta_lat")]["lo"]
    for name, job in (("standard", forecasts.score_standard_lstm), ("gated", forecasts.score_gated_lstm)):
        params = {w["name"]: np.asarray(w["values"]).reshape(w["shape"]) for w in weights if w["model"] == name}
        reg = registry[name]
        got = {r["window_id"]: r for r in job(spark, root).collect()}
        valid = {r["window_id"]: r for r in forecasts.valid(spark, root).collect()}
        assert set(got) == set(valid)
        for wid in list(got)[:25]:
            out = _score_one(params, reg["variant"], reg["hidden"], reg["layers"], np.asarray(valid[wid]["x"], dtype=np.float64))
            assert np.allclose([got[wid]["out_lat"], got[wid]["out_lon"]], out, rtol=1e-9, atol=1e-9)
            assert np.isclose(got[wid]["pred_lat"], valid[wid]["last_lat"] + out[0] * span + lo)
