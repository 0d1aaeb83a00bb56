"""Forecast windows kept current as observations stream in.

Each micro-batch is appended to a feed log partitioned by storm bucket. Storms with an obs_id
not seen before are the changed storms; their windows are rebuilt from all their logged rows and
written once, to the batch's own folder, beside the keys of the changed storms. The window table
takes every storm from the last batch that changed it, so new windows replace a storm's old ones,
also when none are left, and those of other storms are never written again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark.spec import DEFAULT_SPEC, TrackSpec
from trackspark.streaming.feed import DEFAULT_BUCKETS, FeedJob, feed_stream, run_batches
from trackspark.streaming.tables import batch_dir, hash_bucket, read_if_written

WINDOW_SCHEMA = ("sid string, pos bigint, x array<array<float>>, y array<float>, "
                 "last_lat double, last_lon double")
WINDOW_FIELDS = ("sid", "pos", "x", "y", "last_lat", "last_lon")


@dataclass
class RefreshOutput:
    """``windows``: the current window table; ``emitted``: windows with the batch that built them."""

    windows: DataFrame
    emitted: DataFrame


def current_windows(emitted: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """The emitted windows without those of storms that a later batch changed."""
    last = F.max("batch").over(Window.partitionBy(key))
    replaced = changed.select(key, "batch", last.alias("_last")).where(F.col("batch") < F.col("_last"))
    return emitted.join(replaced, [key, "batch"], "left_anti")


def refresh_windows(spark: SparkSession, source: str, out_dir: str, stats: DataFrame, meta: DataFrame,
                    spec: TrackSpec = DEFAULT_SPEC, buckets: int = DEFAULT_BUCKETS,
                    files_per_trigger: int | None = None) -> RefreshOutput:
    """Runs the refresh over every batch that has arrived and returns both outputs."""
    from trackspark.plans.tracks import windows_from_points

    job = FeedJob(out_dir)
    log_path, changed_path, emit_path = job.path("feed_log"), job.path("changed"), job.path("emitted")
    stats = stats.cache()
    meta = meta.cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("bucket", hash_bucket([spec.key], buckets)).persist()
        try:
            touched = sorted(r[0] for r in b.select("bucket").distinct().collect())
            if not touched:
                return
            ids = b.select(spec.key, spec.tiebreak).distinct()
            log = read_if_written(spark, log_path)
            if log is not None:
                prior = log.where(F.col("bucket").isin(touched) & (F.col("batch") != batch_id))
                ids = ids.join(prior.select(spec.tiebreak).distinct(), spec.tiebreak, "left_anti")
            changed_here = batch_dir(changed_path, batch_id)
            ids.select(spec.key).distinct().write.mode("overwrite").parquet(changed_here)
            (b.withColumn("batch", F.lit(batch_id)).hint("rebalance", "bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(log_path))
            rows = (spark.read.parquet(log_path).where(F.col("bucket").isin(touched))
                    .join(spark.read.parquet(changed_here), spec.key, "left_semi").drop("bucket", "batch"))
            windows_from_points(rows, stats, meta, spec).write.mode("overwrite").parquet(batch_dir(emit_path, batch_id))
        finally:
            b.unpersist()

    run_batches(feed_stream(spark, source, files_per_trigger), job, handle, "refresh")
    emitted = read_if_written(spark, emit_path)
    if emitted is None:
        emitted = spark.createDataFrame([], WINDOW_SCHEMA + ", batch int")
        return RefreshOutput(windows=emitted.select(*WINDOW_FIELDS), emitted=_numbered(emitted))
    current = current_windows(emitted, spark.read.parquet(changed_path), spec.key)
    return RefreshOutput(windows=current.select(*WINDOW_FIELDS), emitted=_numbered(emitted))


def _numbered(emitted: DataFrame) -> DataFrame:
    return emitted.select(F.col("batch").cast("long").alias("batch_id"), *WINDOW_FIELDS)
