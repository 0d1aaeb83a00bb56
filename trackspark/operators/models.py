"""Stored recurrent forecasters: checking the weight table and turning it into arrays.

Two variants are stored. ``standard`` keeps, per layer ``k``, ``lstm.weight_ih_l{k}`` (4H x in),
``lstm.weight_hh_l{k}`` (4H x H) and two 4H biases, gates stacked in the order i, f, g, o.
``gated`` keeps, per layer and gate q in f, i, o, g, ``cells.{k}.U{q}.weight`` (H x in) with
its bias and ``cells.{k}.W{q}.weight`` (H x H) without one. Both end in ``head.weight``
(out x H) and ``head.bias``. Either is brought to one canonical form per layer: input matrix,
recurrent matrix and bias with the gates stacked i, f, g, o.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GATED_ORDER = ("f", "i", "o", "g")
CANONICAL_ORDER = ("i", "f", "g", "o")
# Largest number of weight values a set of models may hold before it is broadcast.
MAX_BROADCAST_VALUES = 50_000_000


def _standard_tensors(k: Column, inp: Column, h: Column) -> Column:
    def t(name: str, shape: list[Column]) -> Column:
        return F.struct(F.concat(F.lit(f"lstm.{name}_l"), k.cast("string")).alias("name"),
                        F.array(*shape).alias("want"))
    four_h = h * 4
    return F.array(t("weight_ih", [four_h, inp]), t("weight_hh", [four_h, h]),
                   t("bias_ih", [four_h]), t("bias_hh", [four_h]))


def _gated_tensors(k: Column, inp: Column, h: Column) -> Column:
    parts = []
    for q in GATED_ORDER:
        def t(suffix: str, shape: list[Column]) -> Column:
            return F.struct(F.concat(F.lit("cells."), k.cast("string"), F.lit(f".{suffix}")).alias("name"),
                            F.array(*shape).alias("want"))
        parts += [t(f"U{q}.weight", [h, inp]), t(f"U{q}.bias", [h]), t(f"W{q}.weight", [h, h])]
    return F.array(*parts)


def expected_tensors(registry: DataFrame) -> DataFrame:
    """One row per tensor each registered model needs: ``model, name, want`` (the shape)."""
    k = F.col("_k")
    h = F.col("hidden")
    inp = F.when(k == 0, F.col("input_size")).otherwise(h)
    layers = registry.select("model", "variant", "input_size", "hidden", "out_dim",
                             F.explode(F.sequence(F.lit(0), F.col("layers") - 1)).alias("_k"))
    per_layer = layers.select(
        "model", F.explode(F.when(F.col("variant") == "gated", _gated_tensors(k, inp, h))
                           .otherwise(_standard_tensors(k, inp, h))).alias("t"))
    head = registry.select("model", F.explode(F.array(
        F.struct(F.lit("head.weight").alias("name"), F.array("out_dim", "hidden").alias("want")),
        F.struct(F.lit("head.bias").alias("name"), F.array("out_dim").alias("want")))).alias("t"))
    return per_layer.unionByName(head).select("model", "t.name", F.col("t.want").alias("want"))


def validate_models(registry: DataFrame, weights: DataFrame, meta: DataFrame) -> DataFrame:
    """``model, variant, tensors, reason`` per registered model.

    ``reason`` is the first failing check: 'feature_mismatch' (feature names differ from the
    store's, in order), 'missing_tensor', 'shape_mismatch' (a shape or a value count differs
    from what the registry implies), else 'ok'.
    """
    w = weights.dropDuplicates(["model", "name"])
    counts = weights.groupBy("model").agg(F.count(F.lit(1)).alias("tensors"))
    want = expected_tensors(registry)
    checked = want.join(w.select("model", "name", "shape", F.size("values").alias("_nv")),
                        ["model", "name"], "left")
    product = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, v: acc * v.cast("long"))
    per_model = checked.groupBy("model").agg(
        F.max(F.col("shape").isNull().cast("int")).alias("_missing"),
        F.max(F.coalesce((F.col("shape") != F.col("want")) | (F.col("_nv") != product),
                         F.lit(False)).cast("int")).alias("_bad"))
    names = meta.select(F.col("feature_names").alias("_store_features"))
    out = (registry.join(counts, "model", "left").join(per_model, "model", "left")
           .crossJoin(F.broadcast(names)))
    reason = (F.when(~F.coalesce(F.col("feature_names") == F.col("_store_features"), F.lit(False)),
                     F.lit("feature_mismatch"))
              .when(F.coalesce(F.col("_missing"), F.lit(1)) == 1, F.lit("missing_tensor"))
              .when(F.col("_bad") == 1, F.lit("shape_mismatch"))
              .otherwise(F.lit("ok")))
    return out.select("model", "variant", F.coalesce("tensors", F.lit(0)).cast("long").alias("tensors"),
                      reason.alias("reason"))


def collect_models(registry: DataFrame, weights: DataFrame, status: DataFrame,
                   names: list[str] | None = None) -> dict[str, dict]:
    """Canonical arrays of the usable models (``reason == 'ok'``), for broadcasting.

    Model weights have a fixed size set by the registry, not by the data; the total is checked
    against ``MAX_BROADCAST_VALUES`` before anything reaches the driver.
    """
    ok = status.where(F.col("reason") == "ok").select("model")
    if names is not None:
        ok = ok.where(F.col("model").isin(list(names)))
    w = weights.dropDuplicates(["model", "name"]).join(ok, "model", "left_semi")
    total = w.agg(F.coalesce(F.sum(F.size("values")), F.lit(0))).first()[0]
    if total > MAX_BROADCAST_VALUES:
        raise ValueError(f"model weights hold {total} values, more than {MAX_BROADCAST_VALUES}")
    reg = {r["model"]: r.asDict() for r in registry.join(ok, "model", "left_semi").collect()}
    tensors: dict[str, dict[str, np.ndarray]] = {m: {} for m in reg}
    for r in w.select("model", "name", "shape", "values").collect():
        tensors[r["model"]][r["name"]] = np.asarray(r["values"], dtype=np.float64).reshape(r["shape"])
    return {m: canonical(reg[m], tensors[m]) for m in reg}


def canonical(entry: dict, t: dict[str, np.ndarray]) -> dict:
    """Per-layer ``(wx, wh, b)`` with gates stacked i, f, g, o, plus the head."""
    layers = []
    for k in range(int(entry["layers"])):
        if entry["variant"] == "gated":
            wx = np.vstack([t[f"cells.{k}.U{q}.weight"] for q in CANONICAL_ORDER])
            wh = np.vstack([t[f"cells.{k}.W{q}.weight"] for q in CANONICAL_ORDER])
            b = np.concatenate([t[f"cells.{k}.U{q}.bias"] for q in CANONICAL_ORDER])
        else:
            wx = t[f"lstm.weight_ih_l{k}"]
            wh = t[f"lstm.weight_hh_l{k}"]
            b = t[f"lstm.bias_ih_l{k}"] + t[f"lstm.bias_hh_l{k}"]
        layers.append((wx, wh, b))
    return {"variant": entry["variant"], "hidden": int(entry["hidden"]), "layers": layers,
            "head_w": t["head.weight"], "head_b": t["head.bias"]}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * z) + 1.0)


def forward(model: dict, x: np.ndarray) -> np.ndarray:
    """Scores windows ``x`` (B, T, d): zero start state per window, head on the last step."""
    seq = x
    for wx, wh, b in model["layers"]:
        bsz, steps, _ = seq.shape
        hidden = wh.shape[1]
        pre = seq.reshape(bsz * steps, -1) @ wx.T
        pre = pre.reshape(bsz, steps, -1) + b
        h = np.zeros((bsz, hidden))
        c = np.zeros((bsz, hidden))
        outs = np.empty((bsz, steps, hidden))
        for s in range(steps):
            z = pre[:, s, :] + h @ wh.T
            i = _sigmoid(z[:, :hidden])
            f = _sigmoid(z[:, hidden:2 * hidden])
            g = np.tanh(z[:, 2 * hidden:3 * hidden])
            o = _sigmoid(z[:, 3 * hidden:])
            c = f * c + i * g
            h = o * np.tanh(c)
            outs[:, s, :] = h
        seq = outs
    return seq[:, -1, :] @ model["head_w"].T + model["head_b"]
