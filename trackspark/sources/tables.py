"""Reading the named Parquet tables of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, needed: list[str] | tuple[str, ...], what: str = "input") -> DataFrame:
    """Fails, naming them, when columns are missing; otherwise keeps only the needed columns."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df.select(*needed)
