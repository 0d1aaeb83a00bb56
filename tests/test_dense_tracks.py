"""Storms that report densely, ids of long tracks, refused statistics and exact text files."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from trackspark.functions.numeric import parse_decimal
from trackspark.operators import features, tracks
from trackspark.operators.clean import category_label
from trackspark.plans.tracks import attach_window_ids
from trackspark.sources.tables import read_table
from trackspark.spec import DEFAULT_SPEC


@pytest.fixture(scope="module")
def dense(spark):
    """Made-up track: 600 rows in one day, some at one time, and 200 more without a time."""
    t = F.expr("TIMESTAMP_NTZ'2024-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id div 3)")
    value = lambda k: F.when(F.col("id") % k != 0, F.sin(F.col("id")) * 50)
    return spark.range(800).select(
        F.col("id").alias("obs_id"), F.lit("a").alias("sid"), F.when(F.col("id") < 600, t).alias("time"), value(3).alias("lat"),
        value(7).alias("lon"), value(50).alias("wind"), value(2).alias("pres"), F.lit(None).cast("double").alias("dist2land"), F.lit("NA").alias("basin"))


def test_dense_days_are_cut_into_small_chunks(dense):
    small, whole = replace(DEFAULT_SPEC, chunk_rows=20), replace(DEFAULT_SPEC, chunk_rows=10**9)
    sizes = tracks.rank_in_chunks(dense, small).groupBy(tracks.CHUNK).count()
    assert sizes.agg(F.max("count")).first()[0] <= 20
    cols = ["obs_id", "pos", *DEFAULT_SPEC.numerics, *DEFAULT_SPEC.targets]
    a, b = ({r["obs_id"]: r.asDict() for r in tracks.filled_tracks(dense, s).select(*cols).collect()} for s in (small, whole))
    assert a.keys() == b.keys()
    assert all(a[k][c] == pytest.approx(b[k][c], nan_ok=True) if b[k][c] is not None else a[k][c] is None for k in b for c in cols)


def test_only_long_tracks_are_cut(spark):
    """Made-up tracks of one row a day: 90 and 300 days."""
    rows = spark.range(390).select(
        F.col("id").alias("obs_id"), F.when(F.col("id") < 90, "short").otherwise("long").alias("sid"), F.expr(
            "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_interval(0, 0, 0, id)").alias("time"), *[
            F.col("id").cast("double").alias(c) for c in DEFAULT_SPEC.numerics], F.lit("NA").alias("basin"))
    chunks = tracks.rank_in_chunks(rows, replace(DEFAULT_SPEC, chunk_rows=160)).groupBy("sid", tracks.CHUNK).count()
    found = {r["sid"]: (r["n"], r["most"]) for r in chunks.groupBy("sid").agg(F.count("*").alias("n"), F.max("count").alias("most")).collect()}
    assert found["short"] == (1, 90) and found["long"][0] >= 30 and found["long"][1] <= 10


def test_one_dense_moment_is_spread(spark):
    """Made-up track: 30,000 of its rows share one time; the order by obs_id must hold over all parts."""
    t = F.expr("TIMESTAMP_NTZ'2024-03-01 00:00:00' + make_interval(0, 0, 0, 0, CASE WHEN id < 10 THEN 0 WHEN id < 30010 THEN 5 ELSE 9 END)")
    rows = spark.range(30_020).select(
        F.col("id").alias("obs_id"), F.lit("a").alias("sid"), t.alias("time"), F.when(F.col("id") % 3 == 0, F.col("id") / 1000).alias("lat"),
        *[F.when(F.col("id") == 15_000, F.lit(1.0)).alias(c) for c in ("lon", "wind", "pres", "dist2land")], F.lit("NA").alias("basin"))
    sizes = tracks.rank_in_chunks(rows).groupBy(tracks.CHUNK).count().agg(F.max("count"), F.count("*")).first()
    assert sizes[0] < 1000 and sizes[1] > 100
    filled = tracks.filled_tracks(rows).where("pos != obs_id OR abs(lat - least(obs_id, 30018) / 1000) > 1e-9 OR lon != 1 OR n_rows != 30020")
    assert filled.count() == 0


def test_order_does_not_depend_on_the_session_zone(spark):
    """Made-up track over the hour that New York's clocks repeat in autumn."""
    rows = spark.range(24).select(F.col("id").alias("obs_id"), F.lit("a").alias("sid"), F.expr(
        "TIMESTAMP_NTZ'2024-11-03 00:00:00' + make_interval(0, 0, 0, 0, 0, 10 * id)").alias("time"), *[
            F.col("id").cast("double").alias(c) for c in ("lat", "lon", "wind", "pres", "dist2land")], F.lit("NA").alias("basin"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = tracks.filled_tracks(rows, replace(DEFAULT_SPEC, chunk_seconds=600)).select("obs_id", "pos").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(got) == 24 and all(r.obs_id == r.pos for r in got)


def test_window_ids_of_very_long_tracks_differ(spark):
    w = spark.createDataFrame([("a", 2**24 + 9), ("b", 9), ("a", 9)], "sid string, pos bigint")
    index = spark.createDataFrame([("a", 0), ("b", 1)], "sid string, track_idx bigint")
    assert attach_window_ids(w, index).select("window_id").distinct().count() == 3


def test_one_bad_statistic_refuses_every_range(spark, sf_small):
    bad = read_table(spark, sf_small, "scaler_stats").withColumn("hi", F.when(F.col("name") == "wind", F.lit(None)).otherwise(F.col("hi")))
    for c in ("lo_lon", "span_pres", "lo_delta_lat", "span_delta_lon"):
        with pytest.raises(PySparkException, match="failed their checks"):
            features.stats_row(bad).select(c).collect()


def test_all_white_space_is_trimmed(spark):
    r = spark.createDataFrame([("\t NA\n", "\t12.5 \r\n")], "b string, v string").select(category_label("b"), parse_decimal("v")).first()
    assert tuple(r) == ("NA", 12.5)
