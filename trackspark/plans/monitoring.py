"""Jobs that watch the live feed: newest forecasts, forecast quality, drift and implausible speeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark.functions.geo import haversine_km
from trackspark.functions.numeric import WHITE_SPACE, is_finite, safe_span
from trackspark.operators import clean, order_stats, scoring, tracks, windows
from trackspark.plans.comparisons import error_summary
from trackspark.plans.forecasts import ModelStore
from trackspark.plans.store import with_truth
from trackspark.plans.tracks import encoded_rows
from trackspark.session import shared_dir
from trackspark.sources.tables import read_table
from trackspark.spec import DEFAULT_SPEC, TrackSpec
from trackspark.streaming.feed import valid_position


def _month(time: str) -> Column:
    """First day of the month as text, empty for a missing time, so that it can be joined on."""
    return F.coalesce(F.trunc(F.col(time).cast("date"), "month").cast("string"), F.lit("")).alias("month")


def _as_date(month: str) -> Column:
    return F.nullif(F.col(month), F.lit("")).cast("date").alias("month")


def forecast_latest_positions(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Where every usable model expects each storm next, from its newest position in the feed.

    A storm's last ``n_in`` rows form one input. Storms with fewer rows, without a valid position
    or with a reading that is not finite have no row.
    """
    ms = ModelStore(spark, root)
    points = read_table(spark, root, "track_points").where(F.col(spec.time).isNotNull())
    filled = tracks.filled_tracks(points, spec).crossJoin(F.broadcast(ms.meta.select("n_in")))
    last = filled.where(F.col("labelled_track") & (F.col("n_rows") >= F.col("n_in"))
                        & (F.col("pos") >= F.col("n_rows") - F.col("n_in"))).drop("n_in")
    rows = encoded_rows(last, ms.stats, ms.meta, spec)
    newest = lambda c, name: F.max_by(c, "pos").alias(name)
    inputs = rows.groupBy(spec.key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "features"))), lambda r: r["features"])
        .cast("array<array<float>>").alias("x"),
        newest(spec.time, "time"), newest(spec.lat, "last_lat"), newest(spec.lon, "last_lon"))
    f = ms.forecasts(inputs.where(F.forall(F.flatten("x"), is_finite)))
    return f.select("sid", "model", "time", F.col("last_lat").alias("start_lat"), F.col("last_lon").alias("start_lon"),
                    "pred_lat", "pred_lon")


def monitor_forecast_quality(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast errors on the feed's own windows by month, apart for storms the models have seen.

    ``seen`` marks storms of the stored training and validation windows; rising errors on the
    others tell that the models need to be trained again.
    """
    ms = ModelStore(spark, root)
    rows = tracks.labelled(tracks.filled_tracks(read_table(spark, root, "track_points"), spec), spec)
    cut = windows.cut_windows(encoded_rows(rows, ms.stats, ms.meta, spec), spec, extra=[spec.time])
    cut = with_truth(cut.where(windows.window_is_finite()), ms.stats)
    known = (read_table(spark, root, "window_samples").where(F.col("split").isin("train", "val"))
             .select("sid").distinct().withColumn("seen", F.lit(True)))
    cut = cut.join(known, "sid", "left").select(
        "sid", _month(spec.time), F.coalesce("seen", F.lit(False)).alias("seen"), "x", "last_lat", "last_lon", "true_lat", "true_lon")
    # Both the models and the no-movement forecast read the windows, which are costly to cut.
    shared_dir(spark)
    cut = cut.checkpoint()
    cols = ["month", "seen", "model", "sid", "true_lat", "true_lon", "pred_lat", "pred_lon"]
    e = scoring.with_errors(ms.forecasts(cut).select(*cols).unionByName(scoring.persistence(cut).select(*cols)))
    return error_summary(e, ["month", "seen", "model"]).withColumn("month", _as_date("month"))


def track_speed_profile(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Each storm's slowest, median and fastest speed between observations that follow each other.

    Only rows with a time and a valid position count, the latest revision of each storm time.
    Steps are found within bounded time chunks; the last position of a storm's chunk before gives
    the step into the next one.
    """
    points = read_table(spark, root, "track_points")
    revision = F.max(F.struct("received_at", "obs_id", "lat", "lon")).alias("_m")
    rows = points.where(valid_position()).groupBy("sid", "time").agg(revision).select("sid", "time", "_m.obs_id", "_m.lat", "_m.lon")
    shared_dir(spark)
    rows = tracks.cut_tracks(rows, spec).checkpoint()
    by = ["sid", tracks.CHUNK]
    here = F.struct("time", "lat", "lon")
    ends = rows.groupBy(*by).agg(F.max(here).alias("_end"))
    ends = ends.select(*by, F.lag("_end").over(Window.partitionBy("sid").orderBy(tracks.CHUNK)).alias("_before"))
    steps = rows.withColumn("_prev", F.lag(here).over(Window.partitionBy(*by).orderBy("time"))).join(ends, by)
    steps = steps.withColumn("_prev", F.coalesce("_prev", "_before")).where(F.col("_prev").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("_prev.time"), F.col("time")) / F.lit(3.6e9)
    km = haversine_km(F.col("_prev.lat"), F.col("_prev.lon"), F.col("lat"), F.col("lon"))
    steps = steps.select("sid", "time", (km / hours).alias("kmh"))
    per_value = order_stats.materialize(
        steps.groupBy("sid", "kmh").agg(F.count(F.lit(1)).alias("count"), F.min("time").alias("time")))
    stats = per_value.groupBy("sid").agg(
        F.sum("count").alias("steps"), F.min("kmh").alias("min_kmh"), F.max("kmh").alias("max_kmh"),
        F.min_by("time", F.struct(-F.col("kmh"), F.col("time"))).alias("fastest_at"))
    median = order_stats.wide_percentiles(per_value, ["sid"], "kmh", [0.5], ["median_kmh"], counted=True)
    return points.select("sid").distinct().join(stats.join(median, "sid"), "sid", "left").select(
        "sid", F.coalesce("steps", F.lit(0)).cast("long").alias("steps"), "min_kmh", "median_kmh", "max_kmh", "fastest_at")


def feed_drift_report(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """How far the feed's readings have moved, month by month, from the data the models know.

    Per month and reading: missing values, values outside the training range, and the shift of
    the median in units of that range. For the category: labels the models have no flag for.
    """
    points = clean.null_out_of_range(read_table(spark, root, "track_points").distinct(), spec)
    label = clean.category_label(spec.category)
    blank = F.coalesce(F.btrim(spec.category, F.lit(WHITE_SPACE)) == "", F.lit(True))
    readings = [F.struct(F.lit(c).alias("name"), F.col(c).alias("value"), F.lit(None).cast("string").alias("label"),
                         F.col(c).isNull().alias("gap")) for c in spec.numerics]
    readings.append(F.struct(F.lit(spec.category).alias("name"), F.lit(None).cast("double").alias("value"),
                             label.alias("label"), blank.alias("gap")))
    # One row per distinct value of a month serves the counts and the median.
    values = order_stats.materialize(
        points.select(_month(spec.time), F.inline(F.array(*readings))).groupBy("month", "name", "value", "label", "gap")
        .agg(F.count(F.lit(1)).alias("count")))
    saved = read_table(spark, root, "scaler_stats").where(F.col("role") == "x").select("name", "median", "lo", "hi")
    known = read_table(spark, root, "store_meta").select("basin_categories")
    v = values.join(F.broadcast(saved), "name", "left").crossJoin(F.broadcast(known))
    outside = F.coalesce((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))
                         | ~F.array_contains("basin_categories", F.col("label")), F.lit(False))
    counts = v.groupBy("month", "name").agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col("gap"), F.col("count")).otherwise(0)).alias("missing"),
        F.sum(F.when(outside, F.col("count")).otherwise(0)).alias("outside"))
    finite = values.where(is_finite("value")).select("month", "name", "value", "count")
    medians = order_stats.wide_percentiles(finite, ["month", "name"], "value", [0.5], ["now"], counted=True)
    shift = (F.col("now") - F.col("median")) / safe_span("lo", "hi")
    return (counts.join(medians, ["month", "name"], "left").join(F.broadcast(saved), "name", "left")
            .select(_as_date("month"), "name", "rows", "missing", "outside", shift.alias("shift")))
