"""Jobs that clean, fill, label, split and window the observation tracks of ``track_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators import clean, features, fit, order_stats, split, tracks, windows
from trackspark.session import job_dir
from trackspark.sources import store as store_io
from trackspark.sources.store import meta_row
from trackspark.sources.tables import read_table
from trackspark.spec import DEFAULT_SPEC, TrackSpec

NUMERIC_OUT = ("lat", "lon", "wind", "pres", "dist2land")


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_points")


def fill_basin_category(spark: SparkSession, root: str) -> DataFrame:
    """Every observation with its basin label: trimmed, NULL or empty as 'UNK', 'NA' kept."""
    return _points(spark, root).select("obs_id", clean.category_label("basin").alias("basin"))


def null_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Every observation with NaN readings and impossible positions blanked."""
    pts = _points(spark, root).select("obs_id", "sid", "time", *NUMERIC_OUT)
    return clean.null_out_of_range(pts)


def _tracks(spark: SparkSession, root: str, spec: TrackSpec) -> tracks.Tracks:
    pts = _points(spark, root)
    return tracks.order_tracks(clean.clean_observations(pts, spec), spec)


def _labelled_storms(t: tracks.Tracks) -> DataFrame:
    """Keys of the storms that keep labelled rows, stored: splitting and numbering read them several times."""
    return order_stats.materialize(tracks.storms(t).where(F.col("labelled")).select(t.spec.key))


def interpolate_tracks(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Each distinct observation with its readings filled linearly by position within its track."""
    filled = tracks.fill_tracks(_tracks(spark, root, spec))
    return filled.select("obs_id", "sid", "pos", *spec.numerics)


def next_step_deltas(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Each labelled observation with the change in position to the next one of its track."""
    filled = tracks.fill_tracks(_tracks(spark, root, spec))
    return tracks.labelled(filled, spec).select("obs_id", "sid", "pos", *spec.targets)


def track_index(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Dense number, in key order, of the storms that keep labelled rows."""
    return split.track_index(_labelled_storms(_tracks(spark, root, spec)), spec.key)


def split_by_track(spark: SparkSession, root: str, seed: int = split.DEFAULT_SEED,
                   spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Seeded 70 / 15 / rest split of the storms that keep labelled rows."""
    return split.split_by_track(_labelled_storms(_tracks(spark, root, spec)), seed, key=spec.key)


def labelled_rows(spark: SparkSession, root: str, splits: tuple[str, ...] | None = None,
                  seed: int = split.DEFAULT_SEED, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled, filled rows with their storm's split; only the given splits when named."""
    t = _tracks(spark, root, spec)
    assignment = split.split_by_track(_labelled_storms(t), seed, key=spec.key)
    rows = tracks.labelled(tracks.fill_tracks(t, chunk_extra=assignment), spec)
    if splits is not None:
        rows = rows.where(F.col("split").isin(list(splits)))
    return rows


def _fit_rows(spark: SparkSession, root: str, splits: tuple[str, ...] | None, spec: TrackSpec) -> DataFrame:
    """Labelled rows for fitting: all of them, or those of the named splits. The storm split is
    only worked out when a split is named."""
    if splits is None:
        return _labelled_filled(spark, root, spec)
    return labelled_rows(spark, root, splits, spec=spec)


def fit_medians(spark: SparkSession, root: str, splits: tuple[str, ...] | None = None,
                spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact median of each finite reading over labelled rows (of the given splits)."""
    return fit.fit_medians(_fit_rows(spark, root, splits, spec), spec)


def fit_feature_ranges(spark: SparkSession, root: str, splits: tuple[str, ...] | None = None,
                       spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Min-max range of each filled reading over labelled rows, gaps counted at the median."""
    stats = fit.fit_numeric_stats(_fit_rows(spark, root, splits, spec), spec)
    return stats.select("name", "lo", "hi", "span")


def fit_vocabulary(spark: SparkSession, root: str, splits: tuple[str, ...] | None = None,
                   spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Sorted basin labels of labelled rows with their one-hot position."""
    return fit.fit_vocabulary(_fit_rows(spark, root, splits, spec), spec)


def fit_target_ranges(spark: SparkSession, root: str, splits: tuple[str, ...] | None = None,
                      spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Range of the next-step changes over labelled rows."""
    return fit.fit_target_ranges(_fit_rows(spark, root, splits, spec), spec)


def _saved_stats(spark: SparkSession, root: str, spec: TrackSpec) -> DataFrame:
    return features.stats_row(read_table(spark, root, "scaler_stats"), spec)


def _labelled_filled(spark: SparkSession, root: str, spec: TrackSpec) -> DataFrame:
    return tracks.labelled(tracks.fill_tracks(_tracks(spark, root, spec)), spec)


def impute_median(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled rows with remaining gaps filled by the saved medians, else 0."""
    rows = _labelled_filled(spark, root, spec)
    out = features.impute_median(rows, _saved_stats(spark, root, spec), spec)
    return out.select("obs_id", "sid", "pos", *spec.numerics)


def encoded_rows(labelled_rows: DataFrame, stats: DataFrame, meta: DataFrame,
                 spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled rows imputed, encoded into ``features`` and given scaled targets.

    ``stats`` is the one-row statistics table of ``features.stats_row``; ``meta`` the one-row
    store metadata with ``feature_names``.
    """
    rows = features.impute_median(labelled_rows, stats, spec)
    rows = rows.crossJoin(F.broadcast(meta.select("feature_names")))
    rows = features.encode_features(rows, stats, F.col("feature_names"), spec).drop("feature_names")
    return features.scale_targets(rows, stats, spec)


def windows_from_points(points: DataFrame, stats: DataFrame, meta: DataFrame,
                        spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Finite windows ``sid, pos, x, y, last_lat, last_lon`` of raw observation rows."""
    labelled_rows = tracks.labelled(tracks.filled_tracks(points, spec), spec)
    cut = windows.cut_windows(encoded_rows(labelled_rows, stats, meta, spec), spec)
    return cut.where(windows.window_is_finite()).select("sid", "pos", "x", "y", "last_lat", "last_lon")


def _encoded(spark: SparkSession, root: str, spec: TrackSpec) -> DataFrame:
    meta = meta_row(read_table(spark, root, "store_meta"))
    return encoded_rows(_labelled_filled(spark, root, spec), _saved_stats(spark, root, spec), meta, spec)


def encode_features(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Each labelled row's feature vector from the saved statistics and feature names."""
    return _encoded(spark, root, spec).select("obs_id", "sid", "pos", "features")


def scale_targets(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Each labelled row's next-step changes scaled by the saved target ranges."""
    stats = _saved_stats(spark, root, spec)
    rows = features.scale_targets(_labelled_filled(spark, root, spec), stats, spec)
    return rows.select("obs_id", "sid", "pos", "y_lat", "y_lon")


def sliding_windows(spark: SparkSession, root: str, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Finite 10-step windows of every track, from the saved statistics."""
    meta = meta_row(read_table(spark, root, "store_meta"))
    return windows_from_points(_points(spark, root), _saved_stats(spark, root, spec), meta, spec)


def attach_window_ids(windows_df: DataFrame, index: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``window_id`` = pos * number of tracks + track index: unique for tracks of any length,
    and stable for a given storm set."""
    tracks_total = index.agg(F.count(F.lit(1)).alias("_tracks"))
    ids = windows_df.join(index, spec.key, "inner").crossJoin(F.broadcast(tracks_total))
    return ids.withColumn("window_id", (F.col("pos") * F.col("_tracks") + F.col("track_idx")).cast("long")).drop("track_idx", "_tracks")


def build_window_dataset_from(spark: SparkSession, points: DataFrame, out_dir: str,
                              seed: int = split.DEFAULT_SEED, spec: TrackSpec = DEFAULT_SPEC) -> store_io.BuiltStore:
    """Cleans and fills tracks, splits storms, fits statistics on training rows only, and
    writes the scaled windows, partitioned by split, with the statistics and metadata.

    The labelled rows are written once to the output folder; fitting and windowing both read
    that copy, which also cuts the lineage of the fill. Fails when the train split is empty.
    With circular longitudes the windows also hold their next step in degrees.
    """
    paths = store_io.store_paths(out_dir)
    t = tracks.order_tracks(clean.clean_observations(points, spec), spec)
    storms = _labelled_storms(t)
    assignment = split.split_by_track(storms, seed, key=spec.key)
    rows = tracks.labelled(tracks.fill_tracks(t, chunk_extra=assignment), spec)
    rows.write.mode("overwrite").partitionBy("split").parquet(paths["labelled_rows"])
    rows = spark.read.parquet(paths["labelled_rows"])
    train = rows.where(F.col("split") == "train")

    numeric = fit.fit_numeric_stats(train, spec)
    target = fit.fit_target_ranges(train, spec)
    vocab = fit.fit_vocabulary(train, spec)
    stats_table = numeric.select(F.lit("x").alias("role"), "name", "median", "lo", "hi").unionByName(
        target.select(F.lit("y").alias("role"), "name", F.lit(None).cast("double").alias("median"), "lo", "hi"))
    stats_table.write.mode("overwrite").parquet(paths["scaler_stats"])
    vocab.write.mode("overwrite").parquet(paths["vocabulary"])
    vocab = spark.read.parquet(paths["vocabulary"])
    cats = vocab.agg(F.array_sort(F.collect_list(spec.category)).alias("basin_categories"))
    meta = cats.select(
        F.concat(F.array(*[F.lit(n) for n in spec.feature_names]),
                 F.transform("basin_categories", lambda c: F.concat(F.lit(f"cat__{spec.category}_"), c))
                 ).alias("feature_names"),
        F.array(*[F.lit(n) for n in spec.targets]).alias("target_names"),
        "basin_categories", F.lit(spec.n_in).alias("n_in"), F.lit(spec.n_out).alias("n_out"))
    meta.write.mode("overwrite").parquet(paths["store_meta"])

    stats = features.stats_row(spark.read.parquet(paths["scaler_stats"]), spec)
    meta = meta_row(spark.read.parquet(paths["store_meta"]))
    encoded = encoded_rows(rows, stats, meta, spec)
    extra = ["split", *(spec.targets if spec.circular else ())]
    cut = windows.cut_windows(encoded, spec, extra=extra).where(windows.window_is_finite())
    cut = attach_window_ids(cut, split.track_index(storms, spec.key), spec)
    store_io.write_windows(cut.select(*windows.WINDOW_COLUMNS, *extra[1:]), paths["windows"])
    return store_io.BuiltStore(spark, out_dir)


def build_window_dataset(spark: SparkSession, root: str, out_dir: str | None = None,
                         seed: int = split.DEFAULT_SEED, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """The window store built from ``track_points``: split, scaled 10-step windows."""
    built = build_window_dataset_from(spark, _points(spark, root), out_dir or job_dir(spark, "window_store"),
                                      seed, spec)
    return built.windows.select("split", "sid", "pos", "x", "y", "last_lat", "last_lon")
