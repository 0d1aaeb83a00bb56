"""Data profiles and overviews of the observation table ``track_points``.

Aggregates are single passes with map-side partial aggregation; ranks for the Spearman
correlation and ordered point lists are built from bounded groups, never one task per column.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark.functions.numeric import is_finite, nan_to_null, within
from trackspark.operators import order_stats
from trackspark.operators.tracks import CHUNK, chunk_of
from trackspark.session import job_dir
from trackspark.sources.tables import read_table
from trackspark.spec import DEFAULT_SPEC

READINGS = ("lat", "lon", "wind", "pres", "dist2land")
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_points")


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Point count, distinct storms and mean position of the raw table."""
    p = _points(spark, root)
    return p.agg(F.count(F.lit(1)).alias("points"), F.count_distinct("sid").alias("storms"),
                 F.avg(nan_to_null("lat")).alias("mean_lat"), F.avg(nan_to_null("lon")).alias("mean_lon"))


def _valid_position() -> Column:
    return (within(nan_to_null("lat"), *DEFAULT_SPEC.lat_range).isNotNull()
            & within(nan_to_null("lon"), *DEFAULT_SPEC.lon_range).isNotNull())


def ordered_points(points: DataFrame, keep: Column) -> DataFrame:
    """One row per storm: ``n`` and ``coords``, its distinct kept points in track order.

    Points are first sorted within (storm, time chunk) groups, where copies of one delivery
    collapse, and the sorted chunks are then joined end to end per storm.
    """
    order_key = F.struct(F.col("time").isNull().alias("a"), F.col("time").alias("b"),
                         F.col("obs_id").alias("c"), F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    kept = points.where(keep).withColumn(CHUNK, chunk_of(DEFAULT_SPEC))
    chunks = kept.groupBy("sid", CHUNK).agg(F.array_sort(F.collect_set(order_key)).alias("_pts"))
    per_storm = chunks.groupBy("sid").agg(
        F.array_sort(F.collect_list(F.struct(F.col(CHUNK).alias("k"), F.col("_pts").alias("p")))).alias("_c"))
    flat = F.flatten(F.transform("_c", lambda s: s["p"]))
    return per_storm.select("sid", flat.alias("_all")).select(
        "sid", F.size("_all").cast("long").alias("n"), F.col("_all").alias("_pts"))


def track_polylines(spark: SparkSession, root: str) -> DataFrame:
    """Each storm's ordered list of valid [lat, lon] positions."""
    o = ordered_points(_points(spark, root), _valid_position())
    return o.select("sid", "n", F.transform("_pts", lambda s: F.array(s["lat"], s["lon"])).alias("points"))


def export_track_geojson(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One GeoJSON LineString feature per storm ([lon, lat] pairs), written as JSON lines."""
    o = ordered_points(_points(spark, root), _valid_position() & F.col("time").isNotNull())
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"),
                 F.transform("_pts", lambda s: F.array(s["lon"], s["lat"])).alias("coordinates")).alias("geometry"),
        F.struct(F.col("sid").alias("sid"), F.col("n").alias("points")).alias("properties")))
    out = o.select("sid", F.col("n").alias("points"), feature.alias("feature"))
    path = os.path.join(out_dir or job_dir(spark, "track_geojson"), "features")
    out.write.mode("overwrite").json(path)
    return spark.read.schema("sid string, points long, feature string").json(path)


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each column's position, Spark SQL type and count of present (non-null, non-NaN) values."""
    p = _points(spark, root)
    fields = p.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        present = nan_to_null(c) if f.dataType.typeName() in ("double", "float") else c
        aggs.append(F.count(present).alias(f"_p{i}"))
    row = p.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("type"), F.col(f"_p{i}").alias("present"),
                        F.col("_rows").alias("rows")) for i, f in enumerate(fields)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Missing, infinite, zero and distinct counts, range, moments and quantiles per reading."""
    p = _points(spark, root)
    aggs = []
    for c in READINGS:
        v = F.col(c)
        fin = F.when(is_finite(v), v)
        aggs += [F.count_if(nan_to_null(v).isNull()).alias(f"missing_{c}"),
                 F.count_if(F.abs(v) == F.lit(float("inf"))).alias(f"infinite_{c}"),
                 F.count_if(v == 0).alias(f"zeros_{c}"),
                 F.count_distinct(nan_to_null(v)).alias(f"distinct_{c}"),
                 F.count(fin).alias(f"n_{c}"), F.min(fin).alias(f"min_{c}"), F.max(fin).alias(f"max_{c}"),
                 F.avg(fin).alias(f"mean_{c}"), F.stddev_samp(fin).alias(f"std_{c}"),
                 F.var_pop(fin).alias(f"m2_{c}"), F.skewness(fin).alias(f"g1_{c}"),
                 F.kurtosis(fin).alias(f"g2_{c}")]
    row = p.agg(*aggs)
    names = [f"p{int(round(q * 100)):02d}" for q in QUANTILES]
    qs = order_stats.wide_percentiles(_long_finite(p), ["column"], "value", list(QUANTILES), names)
    row = row.crossJoin(qs.groupBy().agg(*[
        F.max(F.when(F.col("column") == c, F.array(*names))).alias(f"q_{c}") for c in READINGS]))
    entries = []
    for c in READINGS:
        n = F.col(f"n_{c}").cast("double")
        flat = F.coalesce(F.col(f"m2_{c}"), F.lit(0.0)) == 0
        skew = F.when((n >= 3) & ~flat, F.col(f"g1_{c}") * F.sqrt(n * (n - 1)) / (n - 2))
        kurt = F.when((n >= 4) & ~flat,
                      ((n + 1) * F.col(f"g2_{c}") + 6) * (n - 1) / ((n - 2) * (n - 3)))
        q = F.col(f"q_{c}")
        entries.append(F.struct(
            F.lit(c).alias("column"), F.col(f"missing_{c}").alias("missing"),
            F.col(f"infinite_{c}").alias("infinite"), F.col(f"zeros_{c}").alias("zeros"),
            F.col(f"distinct_{c}").alias("distinct"), F.col(f"min_{c}").alias("min"),
            F.col(f"max_{c}").alias("max"), F.col(f"mean_{c}").alias("mean"),
            F.when(n >= 2, F.col(f"std_{c}")).alias("std"), skew.alias("skewness"), kurt.alias("kurtosis"),
            *[q[i].alias(f"p{int(round(qq * 100)):02d}") for i, qq in enumerate(QUANTILES)]))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def profile_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each basin label and each storm key occurs, NULL counted as a value."""
    p = _points(spark, root)
    basin = p.groupBy(F.col("basin").alias("value")).count().select(F.lit("basin").alias("column"), "value", "count")
    sid = p.groupBy(F.col("sid").alias("value")).count().select(F.lit("sid").alias("column"), "value", "count")
    return basin.unionByName(sid)


def _long_finite(p: DataFrame) -> DataFrame:
    """(column, value) for every finite reading."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in READINGS]))
    return p.select(pairs.alias("e")).select("e.*").where(is_finite("value"))


def profile_histograms(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width buckets between each reading's finite min and max, empty buckets included."""
    long = _long_finite(_points(spark, root))
    ranges = long.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    flat = F.col("_hi") == F.col("_lo")
    raw = F.floor((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(bins))
    bucket = F.when(flat, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")
    counts = long.join(F.broadcast(ranges), "column").groupBy("column", bucket.alias("bucket")).count()
    n_buckets = F.when(flat, F.lit(0)).otherwise(F.lit(bins - 1))
    grid = ranges.select("column", "_lo", "_hi", F.explode(F.sequence(F.lit(0), n_buckets)).alias("bucket"))
    lo = F.when(flat, F.col("_lo")).otherwise(F.col("_lo") + F.col("bucket") * width)
    hi = (F.when(flat, F.col("_hi")).when(F.col("bucket") == bins - 1, F.col("_hi"))
          .otherwise(F.col("_lo") + (F.col("bucket") + 1) * width))
    return grid.join(counts, ["column", "bucket"], "left").select(
        "column", "bucket", lo.alias("lo"), hi.alias("hi"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def average_ranks(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Adds the 1-based rank of ``value`` within ``group``; tied values share their average rank."""
    ranks = order_stats.value_ranks(df, group, value)
    ranks = ranks.select(*group, value, (F.col("below") + (F.col("count") + 1) / 2).alias(name))
    return df.join(ranks, [*group, value], "inner")


def profile_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation of every pair of readings over rows where both are finite."""
    p = _points(spark, root)
    pairs = [(a, b) for i, a in enumerate(READINGS) for b in READINGS[i + 1:]]
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("va"),
                                        F.col(b).alias("vb")) for a, b in pairs]))
    long = (p.withColumn("_row", F.monotonically_increasing_id()).select("_row", rows.alias("e"))
            .select("_row", "e.*").where(is_finite("va") & is_finite("vb")))
    ranked = average_ranks(average_ranks(long, ["a", "b"], "va", "ra"), ["a", "b"], "vb", "rb")
    stats = ranked.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_pop("va").alias("_sa"), F.stddev_pop("vb").alias("_sb"),
        F.corr("va", "vb").alias("_p"), F.corr("ra", "rb").alias("_s"))
    usable = (F.col("n") >= 2) & (F.col("_sa") > 0) & (F.col("_sb") > 0)
    full = spark.createDataFrame(pairs, "a string, b string")
    return full.join(stats, ["a", "b"], "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(usable, F.col("_p")).alias("pearson"), F.when(usable, F.col("_s")).alias("spearman"))


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows occurring more than once, identical in every column (NULL = NULL, NaN = NaN)."""
    p = _points(spark, root)
    return p.groupBy(*p.columns).count().where(F.col("count") > 1)


def first_n_tracks(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """All rows of the ``n`` smallest storm keys (a top-n of keys, broadcast as a semi-join)."""
    p = _points(spark, root)
    keys = p.select("sid").distinct().orderBy("sid").limit(n)
    return p.join(F.broadcast(keys), "sid", "left_semi").select("obs_id", "sid", "time", "lat", "lon")


def preview_rows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The first ``k`` rows in storm, time (missing last) and obs_id order, ranked from 1."""
    p = _points(spark, root)
    order = [F.col("sid"), F.col("time").asc_nulls_last(), F.col("obs_id")]
    top = p.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "obs_id", "sid", "time", "lat", "lon", "wind", "pres", "dist2land", "basin")


def distinct_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The set of storm keys."""
    return _points(spark, root).select("sid").distinct()


def approx_profile_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles of each finite reading with rank error at most 1/accuracy; exact counts."""
    p = _points(spark, root)
    aggs = []
    for c in READINGS:
        fin = F.when(is_finite(c), F.col(c))
        aggs += [F.count(fin).alias(f"n_{c}"), F.percentile_approx(fin, list(QUANTILES), accuracy).alias(f"q_{c}")]
    row = p.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.lit(q).alias("q"), F.col(f"n_{c}").alias("n"),
                        F.col(f"q_{c}")[i].alias("value"))
               for c in READINGS for i, q in enumerate(QUANTILES)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
