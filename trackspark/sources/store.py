"""The window store and its metadata: reading, checking and writing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators.windows import WINDOW_COLUMNS
from trackspark.sources.tables import require_columns

META_COLUMNS = ("feature_names", "target_names", "basin_categories", "n_in", "n_out")


def meta_row(meta: DataFrame) -> DataFrame:
    """The single store metadata row, as a one-row table; fails when there is not exactly one."""
    row = meta.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.max(c).alias(c) for c in META_COLUMNS])
    bad = F.col("_rows") != 1
    return row.select(*[F.when(bad, F.raise_error(F.lit("store metadata must hold exactly one row")))
                        .otherwise(F.col(c)).alias(c) if c == "feature_names" else F.col(c)
                        for c in META_COLUMNS])


def load_window_split(store: DataFrame, splits: tuple[str, ...] = ("train", "val", "test")) -> DataFrame:
    """Distinct windows of the chosen splits; fails, naming them, when needed columns are missing."""
    windows = require_columns(store, WINDOW_COLUMNS, "window store")
    windows = windows.where(F.col("split").isin(list(splits)))
    # Rows sharing a window id are copies, equal in every column, so a hash distinct keeps one.
    return windows.distinct().withColumn("x", F.col("x").cast("array<array<float>>")) \
        .withColumn("y", F.col("y").cast("array<float>"))


def write_windows(windows: DataFrame, path: str) -> None:
    """Writes windows as Parquet, one folder per split, sorted by track and position.

    Range partitioning on (split, sid, pos) samples the keys, so a storm holding a large share
    of all windows is cut by position over several writers instead of landing in one.
    """
    (windows.repartitionByRange("split", "sid", "pos").sortWithinPartitions("split", "sid", "pos")
     .write.mode("overwrite").partitionBy("split").parquet(path))


def store_paths(out_dir: str) -> dict[str, str]:
    """Folders of one written store: windows, statistics, vocabulary, metadata, labelled rows."""
    return {name: os.path.join(out_dir, name)
            for name in ("windows", "scaler_stats", "vocabulary", "store_meta", "labelled_rows")}


class BuiltStore:
    """The tables of a window store written by the window-building job."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.paths = store_paths(out_dir)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    @property
    def windows(self) -> DataFrame:
        return self.table("windows").select(*WINDOW_COLUMNS)

    @property
    def scaler_stats(self) -> DataFrame:
        return self.table("scaler_stats")

    @property
    def store_meta(self) -> DataFrame:
        return self.table("store_meta")
