"""Scoring windows with stored forecasters, and the errors of their forecasts.

Weights are broadcast once; windows reach Python in Arrow batches (``mapInArrow``), where each
batch is scored with a few matrix products per step. Every input column is passed through, so
no join is needed to put forecasts beside their windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackspark.functions.geo import haversine_km
from trackspark.operators import order_stats
from trackspark.operators.models import forward
from trackspark.sources.workers import ship_package

#: Windows scored at a time, so that a step's arrays stay small.
BLOCK = 512


def _windows_array(batch: pa.RecordBatch, column: str) -> np.ndarray:
    x = batch.column(column)
    steps = x.value_lengths().to_numpy(zero_copy_only=False)
    inner = x.flatten()
    width = inner.value_lengths().to_numpy(zero_copy_only=False)
    if len(steps) and (steps.min() != steps.max() or width.min() != width.max()):
        raise ValueError("windows of different shapes cannot be scored together")
    values = inner.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    n_steps = int(steps[0]) if len(steps) else 0
    n_width = int(width[0]) if len(width) else 0
    return values.reshape(batch.num_rows, n_steps, n_width)


def score_windows(spark: SparkSession, windows: DataFrame, models: dict[str, dict],
                  x_col: str = "x") -> DataFrame:
    """One row per window and model: the window's columns, ``model`` and ``out`` (scaled).

    ``windows`` must hold finite inputs of one shape (the model's input width).
    """
    ship_package(spark)
    names = sorted(models)
    bc = spark.sparkContext.broadcast(models)
    schema = T.StructType(windows.schema.fields + [
        T.StructField("model", T.StringType()), T.StructField("out", T.ArrayType(T.DoubleType()))])
    arrow_schema = None

    def run(batches):
        nonlocal arrow_schema
        ms = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _windows_array(batch, x_col)
            for name in names:
                out = np.concatenate([forward(ms[name], x[at:at + BLOCK]) for at in range(0, len(x), BLOCK)])
                flat = pa.array(out.reshape(-1), type=pa.float64())
                offsets = pa.array(np.arange(0, out.size + 1, out.shape[1], dtype=np.int32))
                cols = list(batch.columns) + [pa.array([name] * batch.num_rows, type=pa.string()),
                                              pa.ListArray.from_arrays(offsets, flat)]
                yield pa.RecordBatch.from_arrays(cols, names=list(batch.schema.names) + ["model", "out"])

    if not names:
        return spark.createDataFrame([], schema)
    return windows.mapInArrow(run, schema)


def with_predictions(scored: DataFrame) -> DataFrame:
    """Adds ``out_lat``, ``out_lon`` and ``pred_lat``, ``pred_lon`` = anchor + unscaled output.

    Needs the target statistics attached (``lo_delta_lat``, ``span_delta_lat``, ...).
    """
    return (scored.withColumn("out_lat", F.col("out")[0]).withColumn("out_lon", F.col("out")[1])
            .withColumn("pred_lat", F.col("last_lat") + (F.col("out_lat") * F.col("span_delta_lat") + F.col("lo_delta_lat")))
            .withColumn("pred_lon", F.col("last_lon") + (F.col("out_lon") * F.col("span_delta_lon") + F.col("lo_delta_lon"))))


def with_errors(forecasts: DataFrame) -> DataFrame:
    """Adds ``err_km`` (great circle) and the degree errors ``dlat``, ``dlon``."""
    return (forecasts
            .withColumn("err_km", haversine_km(F.col("true_lat"), F.col("true_lon"),
                                               F.col("pred_lat"), F.col("pred_lon")))
            .withColumn("dlat", F.col("pred_lat") - F.col("true_lat"))
            .withColumn("dlon", F.col("pred_lon") - F.col("true_lon")))


def persistence(windows_with_truth: DataFrame) -> DataFrame:
    """The no-movement forecast: the anchor itself (a change of zero degrees)."""
    return (windows_with_truth.withColumn("model", F.lit("persistence"))
            .withColumn("pred_lat", F.col("last_lat")).withColumn("pred_lon", F.col("last_lon")))


def error_metrics(errors: DataFrame, exact: bool = True) -> DataFrame:
    """Per model: n, mean and mean squared km error, P50/P75/P90 km, and degree errors.

    Percentiles are exact distributed order statistics, or approximate with ``exact=False``.
    Degree errors are NULL for the persistence forecast, as in the original report.
    """
    e = F.col("err_km")
    is_base = F.col("model") == "persistence"
    deg_abs = F.when(~is_base, (F.abs("dlat") + F.abs("dlon")) / 2)
    deg_sq = F.when(~is_base, (F.col("dlat") * F.col("dlat") + F.col("dlon") * F.col("dlon")) / 2)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(e).alias("mae_km"), F.avg(e * e).alias("mse_km"),
            F.avg(deg_abs).alias("mae_deg"), F.avg(deg_sq).alias("mse_deg")]
    names = ["p50_km", "p75_km", "p90_km"]
    if exact:
        m = errors.groupBy("model").agg(*aggs)
        per_value = order_stats.materialize(errors.groupBy("model", "err_km").agg(F.count(F.lit(1)).alias("count")))
        q = order_stats.wide_percentiles(per_value, ["model"], "err_km", [0.5, 0.75, 0.9], names, counted=True)
        m = m.join(q, "model", "left")
    else:
        m = errors.groupBy("model").agg(*aggs, F.percentile_approx(e, [0.5, 0.75, 0.9], 10000).alias("_q"))
        m = m.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    return m.select("model", "n", "mae_km", "mse_km", *names, "mae_deg", "mse_deg")
