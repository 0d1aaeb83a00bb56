"""Jobs that score stored forecasters on the window store and measure their errors."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.geo import haversine_km
from trackspark.functions.numeric import WHITE_SPACE
from trackspark.operators import features, models, order_stats, scoring, windows
from trackspark.plans.store import history_columns, valid, with_truth
from trackspark.session import job_dir
from trackspark.sources.store import meta_row
from trackspark.sources.tables import read_table

class ModelStore:
    """The registry, weights, store metadata and statistics of one table folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, *, registry: DataFrame | None = None,
                 weights: DataFrame | None = None, meta: DataFrame | None = None,
                 scaler: DataFrame | None = None):
        self.spark = spark
        self.root = root

        def table(given: DataFrame | None, name: str) -> DataFrame:
            return given if given is not None else read_table(spark, root, name)

        self.registry = table(registry, "model_registry")
        self.weights = table(weights, "model_weights")
        self.meta = meta_row(table(meta, "store_meta"))
        self.scaler = table(scaler, "scaler_stats")
        self.stats = features.stats_row(self.scaler)
        self._status = None
        self._models = None

    @property
    def status(self) -> DataFrame:
        if self._status is None:
            self._status = models.validate_models(self.registry, self.weights, self.meta)
        return self._status

    def usable(self, names: list[str] | None = None) -> dict[str, dict]:
        """Canonical arrays of the models that pass every check (optionally only ``names``)."""
        if self._models is None:
            self._models = models.collect_models(self.registry, self.weights, self.status)
        if names is None:
            return dict(self._models)
        return {m: v for m, v in self._models.items() if m in names}

    def shaped(self, windows_df: DataFrame) -> DataFrame:
        """The windows; fails when an input is not the store's n_in steps of len(feature_names)
        values, as leaving it out would compare forecasters on different windows."""
        m = self.meta.select(F.col("n_in").alias("_n_in"), F.size("feature_names").alias("_nf"))
        ok = (F.size("x") == F.col("_n_in")) & F.forall("x", lambda r: F.size(r) == F.col("_nf"))
        bad = F.raise_error(F.lit("a window's inputs do not have the shape that the store metadata names"))
        checked = F.when(ok, F.col("x")).otherwise(bad.cast(windows_df.schema["x"].dataType))
        return windows_df.crossJoin(F.broadcast(m)).withColumn("x", checked).drop("_n_in", "_nf")

    def forecasts(self, windows_df: DataFrame, names: list[str] | None = None) -> DataFrame:
        """One row per window and usable model with ``out``, predictions and the statistics
        columns dropped again."""
        scored = scoring.score_windows(self.spark, self.shaped(windows_df), self.usable(names))
        out = scoring.with_predictions(features.with_stats(scored, self.stats))
        return out.drop(*self.stats.columns)


def validate_model_store(spark: SparkSession, root: str) -> DataFrame:
    """Each registered model's tensor count and the first check it fails, or 'ok'."""
    return ModelStore(spark, root).status


def _score_one(spark: SparkSession, root: str, model: str) -> DataFrame:
    ms = ModelStore(spark, root)
    f = ms.forecasts(valid(spark, root), [model])
    return f.select("window_id", "out_lat", "out_lon", "pred_lat", "pred_lon")


def score_standard_lstm(spark: SparkSession, root: str) -> DataFrame:
    """Next-position forecast of every valid window by the stored 'standard' model."""
    return _score_one(spark, root, "standard")


def score_gated_lstm(spark: SparkSession, root: str) -> DataFrame:
    """Next-position forecast of every valid window by the stored 'gated' model."""
    return _score_one(spark, root, "gated")


def scaled_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared and absolute error in scaled target units, per usable model and split."""
    f = ModelStore(spark, root).forecasts(valid(spark, root))
    y0 = F.col("y")[0].cast("double")
    y1 = F.col("y")[1].cast("double")
    sq = (F.pow(F.col("out_lat") - y0, 2) + F.pow(F.col("out_lon") - y1, 2)) / 2
    ab = (F.abs(F.col("out_lat") - y0) + F.abs(F.col("out_lon") - y1)) / 2
    return f.groupBy("model", "split").agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse"),
                                           F.avg(ab).alias("mae"))


def test_errors(spark: SparkSession, root: str | None, ms: ModelStore | None = None,
                store: DataFrame | None = None) -> DataFrame:
    """Per valid test window and forecaster (persistence included): truth, forecast, errors.

    ``store`` is the window table (default: the folder's ``window_samples``).
    """
    ms = ms or ModelStore(spark, root)
    store = store if store is not None else read_table(spark, root, "window_samples")
    test = windows.valid_windows(store).where(F.col("split") == "test")
    truth = with_truth(test, ms.stats)
    cols = ["model", "window_id", "sid", "pos", "x", "last_lat", "last_lon", "true_lat", "true_lon",
            "pred_lat", "pred_lon"]
    scored = ms.forecasts(truth).select(*cols)
    base = scoring.persistence(truth).select(*cols)
    return scoring.with_errors(scored.unionByName(base))


def evaluate_store(spark: SparkSession, ms: ModelStore, store: DataFrame, out_dir: str) -> DataFrame:
    """Metric table of every usable model in ``ms`` and the baseline on ``store``'s test windows.

    Writes the per-window forecasts, the metric table and one error curve table for all models
    under ``out_dir``; models whose inputs differ from the store are not scored.
    """
    errors = test_errors(spark, None, ms, store).drop("x")
    errors.write.mode("overwrite").parquet(os.path.join(out_dir, "forecasts"))
    saved = spark.read.parquet(os.path.join(out_dir, "forecasts"))
    scoring.error_metrics(saved).write.mode("overwrite").parquet(os.path.join(out_dir, "metrics"))
    error_curve(saved).write.mode("overwrite").parquet(os.path.join(out_dir, "error_curves"))
    return spark.read.parquet(os.path.join(out_dir, "metrics"))


def evaluate_forecasters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Great-circle and degree error metrics per forecaster on the folder's test windows."""
    return evaluate_store(spark, ModelStore(spark, root), read_table(spark, root, "window_samples"),
                          out_dir or job_dir(spark, "evaluation"))


def error_curve(errors: DataFrame) -> DataFrame:
    """Per model, errors ascending with ``rank`` 1..n and ``ecdf`` = rank / n.

    Tied errors take distinct consecutive ranks. Ranks come from exact distributed order
    statistics over distinct error values, so no model's errors sit in one task.
    """
    c = order_stats.rank_curve(errors.select("model", F.col("err_km").alias("error_km")), ["model"], "error_km")
    return c.select("model", "rank", "error_km", (F.col("rank") / F.col("n")).alias("ecdf"))


def error_ecdf(spark: SparkSession, root: str) -> DataFrame:
    """Empirical distribution curve of each forecaster's test errors."""
    return error_curve(test_errors(spark, root))


def sorted_error_curve(spark: SparkSession, root: str) -> DataFrame:
    """Each forecaster's test errors in ascending order with a 0-based rank."""
    c = error_curve(test_errors(spark, root))
    return c.select("model", (F.col("rank") - 1).alias("rank"), "error_km")


def last_step_basin(x: Column, feature_names: Column, categories: Column) -> Column:
    """The first category whose one-hot flag is 1 in the window's last step, else 'none'."""
    last = F.element_at(x, -1)

    def flag(c: Column) -> Column:
        i = F.array_position(feature_names, F.concat(F.lit("cat__basin_"), c)).cast("int")
        return F.when(i > 0, F.element_at(last, F.greatest(i, F.lit(1)))) == F.lit(1.0)

    hits = F.filter(categories, lambda c: F.coalesce(flag(c), F.lit(False)))
    return F.coalesce(F.element_at(hits, 1), F.lit("none"))


def error_by_basin(spark: SparkSession, root: str) -> DataFrame:
    """Each forecaster's test error by the basin of the window's last step."""
    ms = ModelStore(spark, root)
    e = test_errors(spark, root, ms).crossJoin(
        F.broadcast(ms.meta.select("feature_names", "basin_categories")))
    e = e.withColumn("basin", last_step_basin(F.col("x"), F.col("feature_names"), F.col("basin_categories")))
    # One aggregate per (model, basin, error) feeds both the means and the percentile, so the
    # forecasts are scored once.
    per_value = order_stats.materialize(e.groupBy("model", "basin", "err_km").agg(F.count(F.lit(1)).alias("count")))
    stats = per_value.groupBy("model", "basin").agg(
        F.sum("count").alias("n"), (F.sum(F.col("err_km") * F.col("count")) / F.sum("count")).alias("mae_km"))
    p90 = order_stats.wide_percentiles(per_value, ["model", "basin"], "err_km", [0.9], ["p90_km"], counted=True)
    return stats.join(p90, ["model", "basin"], "left").select("model", "basin", "n", "mae_km", "p90_km")


def path_length_km(lat: Column, lon: Column) -> Column:
    """Along-track great-circle length of the positions in two equal-length arrays, in km."""
    steps = F.sequence(F.lit(1), F.greatest(F.size(lat) - 1, F.lit(1)))
    legs = F.transform(steps, lambda i: F.when(i < F.size(lat), haversine_km(
        F.element_at(lat, i), F.element_at(lon, i), F.element_at(lat, i + 1), F.element_at(lon, i + 1))))
    return F.aggregate(F.filter(legs, lambda d: d.isNotNull()), F.lit(0.0), lambda acc, d: acc + d)


def error_by_lead_distance(spark: SparkSession, root: str, band_km: float = 250.0) -> DataFrame:
    """Each forecaster's test error by how far the storm moved over the window's own steps.

    The window's positions are unscaled and their along-track length is cut into bands of
    ``band_km``. Per model and band: windows, mean km error, the no-movement forecast's mean km
    error on the same windows, and the skill 1 - mae / baseline mae (NULL when the baseline's
    error is 0). A positive skill marks bands where the model beats persistence.
    """
    ms = ModelStore(spark, root)
    e = history_columns(test_errors(spark, root, ms), ms.scaler, ms.meta)
    e = e.withColumn("_band", F.floor(path_length_km(F.col("history_lat"), F.col("history_lon")) / F.lit(band_km)))
    # The small per-band table is read twice (model rows and the baseline beside them);
    # materializing it scores the windows once.
    per_band = order_stats.materialize(
        e.groupBy("model", "_band").agg(F.count(F.lit(1)).alias("n"), F.avg("err_km").alias("mae_km")))
    base = per_band.where(F.col("model") == "persistence").select("_band", F.col("mae_km").alias("baseline_mae_km"))
    out = per_band.join(base, "_band", "left")
    skill = F.when(F.col("baseline_mae_km") > 0, F.lit(1.0) - F.col("mae_km") / F.col("baseline_mae_km"))
    return out.select("model", (F.col("_band") * F.lit(band_km)).alias("moved_lo_km"),
                      ((F.col("_band") + 1) * F.lit(band_km)).alias("moved_hi_km"),
                      "n", "mae_km", "baseline_mae_km", skill.alias("skill"))


def approx_error_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """P50, P75 and P90 of each forecaster's test error, with rank error at most 1/accuracy."""
    e = test_errors(spark, root)
    q = F.percentile_approx("err_km", [0.5, 0.75, 0.9], accuracy)
    m = e.groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return m.select("model", "n", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p75_km"),
                    F.col("_q")[2].alias("p90_km"))


def align_model_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Truth and each stored model's prediction, one column pair per model, per test window."""
    ms = ModelStore(spark, root)
    test = with_truth(valid(spark, root).where(F.col("split") == "test"), ms.stats)
    f = ms.forecasts(test.select("window_id", "x", "last_lat", "last_lon"), ["standard", "gated"])
    wide = f.groupBy("window_id").agg(
        *[F.max(F.when(F.col("model") == m, F.col(c))).alias(f"{m}_{c[5:]}")
          for m in ("standard", "gated") for c in ("pred_lat", "pred_lon")])
    return test.select("window_id", "true_lat", "true_lon").join(wide, "window_id", "left").select(
        "window_id", "true_lat", "true_lon", "standard_lat", "standard_lon", "gated_lat", "gated_lon")


def _pairs(lat: Column, lon: Column) -> Column:
    return F.zip_with(lat, lon, lambda a, b: F.array(a, b))


def export_forecast_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """A JSON case-study record for every valid test window, written as JSON lines."""
    ms = ModelStore(spark, root)
    test = with_truth(valid(spark, root).where(F.col("split") == "test"), ms.stats)
    test = history_columns(test, ms.scaler, ms.meta)
    preds = ms.forecasts(test.select("window_id", "x", "last_lat", "last_lon"))
    per_window = preds.groupBy("window_id").agg(F.map_from_entries(F.collect_list(
        F.struct("model", F.array("pred_lat", "pred_lon")))).alias("predictions"))
    rec = test.join(per_window, "window_id", "left").select(
        "window_id",
        F.to_json(F.struct(
            _pairs(F.col("history_lat"), F.col("history_lon")).alias("history"),
            F.array("last_lat", "last_lon").alias("start"),
            F.array("true_lat", "true_lon").alias("truth"),
            F.coalesce(F.col("predictions"), F.create_map().cast("map<string,array<double>>")).alias("predictions"),
        )).alias("record"))
    path = os.path.join(out_dir or job_dir(spark, "forecast_json"), "records")
    rec.write.mode("overwrite").json(path)
    return spark.read.schema("window_id long, record string").json(path)


def requested_cases(spark: SparkSession, root: str, ms: ModelStore) -> DataFrame:
    """Requests with their status and the usable models each asks for."""
    req = read_table(spark, root, "case_requests")
    store = windows.distinct_windows(read_table(spark, root, "window_samples"))
    found = req.join(store.select("window_id", F.lit(True).alias("_found"),
                                  windows.window_is_finite().alias("_finite")), "window_id", "left")
    status = (F.when(F.col("window_id").isNull() | F.col("_found").isNull(), F.lit("unknown"))
              .when(~F.col("_finite"), F.lit("invalid")).otherwise(F.lit("ok")))
    return found.withColumn("status", status).drop("_found", "_finite")


def forecast_case_studies(spark: SparkSession, root: str) -> DataFrame:
    """Answers each case request: past track, start, true next position and predictions."""
    ms = ModelStore(spark, root)
    req = requested_cases(spark, root, ms)
    usable = ms.status.where(F.col("reason") == "ok").select(
        "model", F.lower(F.btrim("model", F.lit(WHITE_SPACE))).alias("_key"))
    ok = req.where(F.col("status") == "ok")
    asked = ok.select("request_id", "window_id",
                      F.explode_outer(F.array_distinct(F.transform("models", lambda m: F.lower(F.btrim(m, F.lit(WHITE_SPACE)))))).alias("_key"))
    empty = ok.where(F.size("models") == 0).select("request_id", "window_id")
    picked = (asked.join(F.broadcast(usable), "_key", "inner").select("request_id", "window_id", "model")
              .unionByName(empty.crossJoin(F.broadcast(usable.select("model")))))
    store = valid(spark, root)
    wanted = store.join(ok.select("window_id").distinct(), "window_id", "left_semi")
    wanted = history_columns(with_truth(wanted, ms.stats), ms.scaler, ms.meta)
    preds = ms.forecasts(wanted.select("window_id", "x", "last_lat", "last_lon"))
    per_req = picked.join(preds.select("window_id", "model", "pred_lat", "pred_lon"), ["window_id", "model"], "inner")
    maps = per_req.groupBy("request_id").agg(F.map_from_entries(F.collect_list(
        F.struct("model", F.array("pred_lat", "pred_lon")))).alias("_pred"))
    out = (req.join(wanted.select("window_id", "history_lat", "history_lon", "last_lat", "last_lon",
                                  "true_lat", "true_lon"), "window_id", "left")
           .join(maps, "request_id", "left"))
    is_ok = F.col("status") == "ok"
    empty_map = F.create_map().cast("map<string,array<double>>")
    return out.select(
        "request_id", "window_id", "status",
        *[F.when(is_ok, F.col(c)).alias(c) for c in ("history_lat", "history_lon")],
        F.when(is_ok, F.col("last_lat")).alias("start_lat"), F.when(is_ok, F.col("last_lon")).alias("start_lon"),
        F.when(is_ok, F.col("true_lat")).alias("true_lat"), F.when(is_ok, F.col("true_lon")).alias("true_lon"),
        F.when(is_ok, F.coalesce(F.col("_pred"), empty_map)).alias("predictions"))


def _point(lat: Column, lon: Column) -> Column:
    return F.to_json(F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")))


def _line(coords: Column) -> Column:
    return F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")))


def export_case_geometry(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON geometry of each answered case request, one row per map feature."""
    cases = forecast_case_studies(spark, root).where(F.col("status") == "ok")
    history = cases.select("request_id", F.lit("history").alias("kind"), F.lit(None).cast("string").alias("model"),
                           _line(F.zip_with("history_lon", "history_lat", lambda a, b: F.array(a, b))).alias("geometry"))
    start = cases.select("request_id", F.lit("start").alias("kind"), F.lit(None).cast("string").alias("model"),
                         _point(F.col("start_lat"), F.col("start_lon")).alias("geometry"))
    truth = cases.select("request_id", F.lit("truth").alias("kind"), F.lit(None).cast("string").alias("model"),
                         _point(F.col("true_lat"), F.col("true_lon")).alias("geometry"))
    seg_truth = cases.select("request_id", F.lit("segment").alias("kind"), F.lit("truth").alias("model"),
                             _line(F.array(F.array("start_lon", "start_lat"), F.array("true_lon", "true_lat"))).alias("geometry"))
    p = cases.select("request_id", "start_lat", "start_lon", F.explode("predictions").alias("model", "_p"))
    pred = p.select("request_id", F.lit("prediction").alias("kind"), "model",
                    _point(F.col("_p")[0], F.col("_p")[1]).alias("geometry"))
    seg_pred = p.select("request_id", F.lit("segment").alias("kind"), "model",
                        _line(F.array(F.array("start_lon", "start_lat"),
                                      F.array(F.col("_p")[1], F.col("_p")[0]))).alias("geometry"))
    return history.unionByName(start).unionByName(truth).unionByName(seg_truth).unionByName(pred).unionByName(seg_pred)
