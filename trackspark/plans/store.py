"""Jobs over the window store: validity, numbering, truth, audits, labels and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.geo import haversine_km
from trackspark.functions.numeric import is_finite, safe_span
from trackspark.functions.shuffle import shuffled_place
from trackspark.functions.text import case_label, point_label
from trackspark.operators import features, windows
from trackspark.sources import store as store_io
from trackspark.sources.tables import read_table
from trackspark.spec import DEFAULT_SPEC, TrackSpec

DEFAULT_BATCH = 128


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_samples")


def _stats(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    return features.stats_row(read_table(spark, root, "scaler_stats"), spec)


def _meta(spark: SparkSession, root: str) -> DataFrame:
    return store_io.meta_row(read_table(spark, root, "store_meta"))


def valid(spark: SparkSession, root: str) -> DataFrame:
    return windows.valid_windows(_store(spark, root))


def filter_finite_windows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct windows whose inputs, target and anchor are all finite."""
    return valid(spark, root).select(*windows.WINDOW_COLUMNS)


def numbered(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Valid windows with their ordinal ``sample_id`` in their split (one split when named)."""
    v = valid(spark, root)
    if split is not None:
        v = v.where(F.col("split") == split)
    return windows.sample_index(v)


def sample_index(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal of each valid window within its split, by storm, position and window id."""
    return numbered(spark, root).select("window_id", "split", "sample_id")


def with_truth(windows_df: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds the true next position (anchor plus unscaled target) and drops the statistics."""
    out = windows.next_position(features.with_stats(windows_df, stats))
    return out.drop(*stats.columns)


def next_position_truth(spark: SparkSession, root: str) -> DataFrame:
    """The observed position after each valid window, in degrees."""
    out = with_truth(valid(spark, root), _stats(spark, root))
    return out.select("window_id", "sid", "pos", "true_lat", "true_lon")


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Storms, distinct windows and valid windows per split of the store."""
    d = windows.distinct_windows(_store(spark, root))
    return d.groupBy("split").agg(
        F.count_distinct("sid").alias("storms"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(windows.window_is_finite()).alias("valid_windows"))


def finite_audit(spark: SparkSession, root: str) -> DataFrame:
    """Non-finite windows per split against the total; whether the split is all finite."""
    d = windows.distinct_windows(_store(spark, root))
    agg = d.groupBy("split").agg(F.count(F.lit(1)).alias("total"),
                                 F.count_if(~windows.window_is_finite()).alias("invalid"))
    return agg.withColumn("all_finite", F.col("invalid") == 0)


def load_window_split(spark: SparkSession, root: str,
                      splits: tuple[str, ...] = ("train", "val", "test")) -> DataFrame:
    """Distinct windows of the chosen splits, checked for the needed columns."""
    return store_io.load_window_split(_store(spark, root), splits)


def validate_window_store(spark: SparkSession, root: str) -> DataFrame:
    """Per split: rows, distinct windows, repeats, and windows with a bad shape, a non-finite
    input or target, or no usable anchor, judged against the store metadata."""
    meta = _meta(spark, root).select(
        "n_in", F.size("feature_names").alias("_nf"), F.size("target_names").alias("_nt"))
    per_window = (_store(spark, root).groupBy("split", "window_id")
                  .agg(F.count(F.lit(1)).alias("_copies"), F.first("x").alias("x"),
                       F.first("y").alias("y"), F.first("last_lat").alias("last_lat"),
                       F.first("last_lon").alias("last_lon")))
    w = per_window.crossJoin(F.broadcast(meta))
    bad_shape = ((F.size("x") != F.col("n_in"))
                 | F.exists("x", lambda r: F.coalesce(F.size(r) != F.col("_nf"), F.lit(True)))
                 | (F.size("y") != F.col("_nt")))
    bad_value = (F.coalesce(F.exists(F.flatten("x"), lambda v: ~is_finite(v)), F.lit(True))
                 | F.coalesce(F.exists("y", lambda v: ~is_finite(v)), F.lit(True)))
    no_anchor = ~(is_finite("last_lat") & is_finite("last_lon"))
    return w.groupBy("split").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("windows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.count_if(F.coalesce(bad_shape, F.lit(True))).alias("bad_shape"),
        F.count_if(bad_value).alias("non_finite"),
        F.count_if(no_anchor).alias("no_anchor"))


def dedupe_window_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the store with each window once, one folder per split, and reads it back."""
    from trackspark.session import job_dir

    path = out_dir or job_dir(spark, "window_store")
    d = windows.distinct_windows(_store(spark, root)).select(*windows.WINDOW_COLUMNS)
    store_io.write_windows(d, path)
    return spark.read.parquet(path).select(*windows.WINDOW_COLUMNS)


def test_windows_with_truth(spark: SparkSession, root: str) -> DataFrame:
    """Valid test windows with their true next position."""
    v = valid(spark, root).where(F.col("split") == "test")
    return with_truth(v, _stats(spark, root))


def persistence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """No-movement forecast for each valid test window and its great-circle miss in km."""
    t = test_windows_with_truth(spark, root)
    return t.select("window_id", F.col("last_lat").alias("pred_lat"), F.col("last_lon").alias("pred_lon"),
                    haversine_km(F.col("true_lat"), F.col("true_lon"), F.col("last_lat"),
                                 F.col("last_lon")).alias("error_km"))


def step_distance_km(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle length of the step after each valid window."""
    t = with_truth(valid(spark, root), _stats(spark, root))
    return t.select("window_id", "split",
                    haversine_km(F.col("last_lat"), F.col("last_lon"), F.col("true_lat"),
                                 F.col("true_lon")).alias("km"))


def history_columns(windows_df: DataFrame, scaler_stats: DataFrame, meta: DataFrame,
                    spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``history_lat`` and ``history_lon``: the window's positions, unscaled, in double.

    The positions sit where ``num__<lat>`` and ``num__<lon>`` appear in the feature names.
    """
    stats = features.stats_row(scaler_stats, spec).select(
        f"lo_{spec.lat}", f"span_{spec.lat}", f"lo_{spec.lon}", f"span_{spec.lon}")
    idx = meta.select(F.array_position("feature_names", f"num__{spec.lat}").alias("_ilat"),
                      F.array_position("feature_names", f"num__{spec.lon}").alias("_ilon"))
    w = windows_df.crossJoin(F.broadcast(stats.crossJoin(idx)))

    def unscale(i: str, c: str):
        return F.transform("x", lambda r: F.element_at(r, F.col(i).cast("int")).cast("double")
                           * F.col(f"span_{c}") + F.col(f"lo_{c}"))

    w = w.withColumn("history_lat", unscale("_ilat", spec.lat)).withColumn("history_lon", unscale("_ilon", spec.lon))
    return w.drop("_ilat", "_ilon", *stats.columns)


def unscale_history(spark: SparkSession, root: str) -> DataFrame:
    """The ten past positions of each valid window in degrees."""
    h = history_columns(valid(spark, root), read_table(spark, root, "scaler_stats"), _meta(spark, root))
    return h.select("window_id", "history_lat", "history_lon")


def lookup_samples(spark: SparkSession, root: str, ids: tuple[int, ...] = (0, 1, 2, 3, 4)) -> DataFrame:
    """Test windows by ordinal sample number; unknown or negative numbers match nothing."""
    wanted = spark.createDataFrame([(int(i),) for i in ids], "sample_id long").distinct()
    t = numbered(spark, root, "test")
    return t.join(wanted, "sample_id", "left_semi").select(
        "sample_id", "window_id", "sid", "pos", "last_lat", "last_lon")


def random_case_samples(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """A seeded choice of min(k, n) test windows, with their display labels."""
    t = numbered(spark, root, "test")
    order = F.xxhash64(F.lit(seed), F.col("window_id"))
    picked = t.orderBy(order, F.col("sample_id")).limit(k)
    return picked.select("sample_id", "window_id",
                         case_label(F.col("sample_id"), F.col("last_lat"), F.col("last_lon")).alias("label"))


def format_case_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label and start-point label of every valid test window."""
    t = numbered(spark, root, "test")
    return t.select("sample_id",
                    case_label(F.col("sample_id"), F.col("last_lat"), F.col("last_lon")).alias("label"),
                    point_label(F.col("last_lat"), F.col("last_lon")).alias("point_label"))


def assign_batches(numbered_df: DataFrame, epoch: int = 0, seed: int = 1337,
                   batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Adds ``batch_id``: val and test keep ordinal order; train is reshuffled per epoch.

    Needs ``sample_id`` and the split's size ``n_split``. The training order is a keyed permutation of
    the sample numbers, worked out row by row, so a new epoch neither sorts nor shuffles the store.
    """
    place = F.when(F.col("split") == "train", shuffled_place(F.col("sample_id"), F.col("n_split"), seed, epoch)).otherwise(F.col("sample_id"))
    return numbered_df.withColumn("batch_id", F.floor(place / F.lit(batch_size)).cast("long"))


def epoch_batches(spark: SparkSession, root: str, epoch: int = 0, seed: int = 1337,
                  batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Batch of every valid window for one epoch."""
    sized = windows.sample_index(valid(spark, root), total="n_split")
    return assign_batches(sized, epoch, seed, batch_size).select("split", "window_id", "batch_id")


def check_feature_stats(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Each saved statistics row with its span and whether it can be used."""
    stats = read_table(spark, root, "scaler_stats")
    targets = _meta(spark, root).select(F.col("target_names").alias("_targets"))
    s = stats.crossJoin(F.broadcast(targets))
    return s.select("role", "name", "median", "lo", "hi", safe_span("lo", "hi").alias("span"),
                    features.stat_is_ok(spec, F.col("_targets")).alias("ok"))
