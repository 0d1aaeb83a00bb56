"""Sliding input windows over tracks, and row-level operators on the window store.

Windows are cut from bounded groups: each track is split into blocks of ``block_rows``
positions, and the last ``n_in - 1`` rows of a block are copied into the next block, so every
window finds its whole history inside one block. A very long track therefore spreads over many
tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions.geo import wrap_longitude
from trackspark.functions.numeric import is_finite
from trackspark.operators.ranking import ordinal
from trackspark.spec import DEFAULT_SPEC, TrackSpec

WINDOW_COLUMNS = ("window_id", "split", "sid", "pos", "x", "y", "last_lat", "last_lon")
SAMPLE_BLOCK = 4096


def cut_windows(rows: DataFrame, spec: TrackSpec = DEFAULT_SPEC, features: str = "features",
                targets: tuple[str, str] = ("y_lat", "y_lon"), extra: Sequence[str] = ()) -> DataFrame:
    """Stride-1 windows of ``n_in`` feature rows per track.

    ``rows`` are labelled rows (positions 0 .. n_rows - 2 of each track) with ``pos``,
    ``n_rows``, the feature array, the scaled targets and the filled position. A window ends at
    each ``pos`` from ``n_in - 1`` to ``n_rows - 3`` (``n_rows - 2`` with ``keep_last``): the
    original pipeline leaves out the window whose last row directly precedes the final row.
    ``x`` holds the features of ``pos - n_in + 1 .. pos``; ``y`` and the anchor come from ``pos``.
    """
    k = spec.n_in - 1
    size = spec.block_rows
    pos = F.col("pos")
    blk = F.floor(pos / F.lit(size)).cast("long")
    homes = F.when((pos % F.lit(size)) >= F.lit(size - k), F.array(blk, blk + 1)).otherwise(F.array(blk))
    cols = [spec.key, "pos", "n_rows", features, *targets, spec.lat, spec.lon, *extra]
    x = rows.select(*cols).withColumn("_blk", F.explode(homes))
    w = Window.partitionBy(spec.key, "_blk").orderBy("pos")
    x = x.withColumn("_x", F.collect_list(features).over(w.rowsBetween(-k, 0)))
    last_end = F.col("n_rows") - (2 if spec.keep_last else 3)
    keep = (F.col("_blk") == blk) & (pos >= F.lit(k)) & (pos <= last_end) & (F.size("_x") == spec.n_in)
    return x.where(keep).select(
        spec.key, "pos", *extra,
        F.col("_x").cast("array<array<float>>").alias("x"),
        F.array(*[F.col(t) for t in targets]).cast("array<float>").alias("y"),
        F.col(spec.lat).alias("last_lat"), (wrap_longitude(F.col(spec.lon)) if spec.circular else F.col(spec.lon)).alias("last_lon"))


def window_is_finite(x: Column | None = None, y: Column | None = None,
                     last_lat: Column | None = None, last_lon: Column | None = None) -> Column:
    """True when every input, both targets and the anchor are present and finite.

    Empty inputs or targets fail; NULL counts as not finite. Never NULL.
    """
    x = F.col("x") if x is None else x
    y = F.col("y") if y is None else y
    last_lat = F.col("last_lat") if last_lat is None else last_lat
    last_lon = F.col("last_lon") if last_lon is None else last_lon
    flat = F.flatten(x)
    ok = ((F.size(flat) > 0) & F.forall(flat, is_finite)
          & (F.size(y) > 0) & F.forall(y, is_finite)
          & is_finite(last_lat) & is_finite(last_lon))
    return F.coalesce(ok, F.lit(False))


def inputs_are_finite(x: Column | None = None, y: Column | None = None) -> Column:
    """True when every input and target value is present and finite (anchor not checked)."""
    x = F.col("x") if x is None else x
    y = F.col("y") if y is None else y
    flat = F.flatten(x)
    ok = (F.size(flat) > 0) & F.forall(flat, is_finite) & (F.size(y) > 0) & F.forall(y, is_finite)
    return F.coalesce(ok, F.lit(False))


def distinct_windows(store: DataFrame) -> DataFrame:
    """One row per window id. Rows sharing an id are copies, equal in every column, so a hash
    distinct keeps one; it is combined map-side when copies are common and skips that step
    when they are rare."""
    return store.distinct()


def valid_windows(store: DataFrame) -> DataFrame:
    """Distinct windows whose inputs, target and anchor are all finite."""
    return distinct_windows(store).where(window_is_finite())


def sample_index(windows: DataFrame, name: str = "sample_id", total: str | None = None) -> DataFrame:
    """0-based ordinal of each window within its split, by ``sid``, ``pos``, ``window_id``, and the split's size as ``total``."""
    bucket = F.struct(F.col("sid"), F.floor(F.col("pos") / F.lit(SAMPLE_BLOCK)))
    return ordinal(windows, [F.col("sid"), F.col("pos"), F.col("window_id")], bucket, name,
                   partition_by=["split"], total=total)


def next_position(stats_attached: DataFrame) -> DataFrame:
    """Adds ``true_lat``, ``true_lon``: the anchor plus the unscaled target, in double.

    Needs the target statistics attached (``lo_delta_lat``, ``span_delta_lat``, ...).
    Longitudes are not wrapped.
    """
    y0 = F.col("y")[0].cast("double")
    y1 = F.col("y")[1].cast("double")
    return (stats_attached
            .withColumn("true_lat", F.col("last_lat") + (y0 * F.col("span_delta_lat") + F.col("lo_delta_lat")))
            .withColumn("true_lon", F.col("last_lon") + (y1 * F.col("span_delta_lon") + F.col("lo_delta_lon"))))
