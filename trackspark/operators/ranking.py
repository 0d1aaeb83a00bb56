"""Global ordinals without a single-task window.

An ordinal over a whole table would put every row into one task. Here a table is cut into ranges
of its order at sampled boundaries, so that parts hold about as many rows each whatever the values
are; the parts' totals (one row per part) give each part's offset, and only rows of one part are
summed or ranked together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.session import shared_dir

PART = "_part"


def range_parts(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``_part``: numbers that never decrease along ``order``, for ranges of like size.

    The table is written to the shared checkpoint folder, as another run of the same plan could
    sample other boundaries. Rows equal in ``order`` share a part.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()).checkpoint()


def running_counts(df: DataFrame, groups: Sequence[str], order: Sequence[str], count: str) -> DataFrame:
    """Adds ``below``, the sum of ``count`` over the group's earlier rows, and ``n``, over all.

    Rows must differ in ``groups`` and ``order``; groups must not be NULL.
    """
    g = list(groups)
    parts = range_parts(df, [*g, *order])
    sizes = parts.groupBy(*g, PART).agg(F.sum(count).alias("_pn"))
    earlier = Window.partitionBy(*g).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*g, PART, F.coalesce(F.sum("_pn").over(earlier), F.lit(0)).alias("_off"),
                         F.sum("_pn").over(Window.partitionBy(*g)).cast("long").alias("n"))
    inside = Window.partitionBy(*g, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_off") + F.coalesce(F.sum(count).over(inside), F.lit(0))
    return parts.join(sizes, [*g, PART]).withColumn("below", below.cast("long")).drop(PART, "_off")


def ordinal(df: DataFrame, order: Sequence[Column], bucket: Column, name: str,
            partition_by: Sequence[str] = (), total: str | None = None) -> DataFrame:
    """Adds ``name``: the 0-based place of each row in ``order`` within ``partition_by``, and ``total``, if
    named: the rows there.

    ``bucket`` must be non-decreasing along ``order`` and hold few enough rows for one task; only
    the table of bucket sizes is cut into ranges. Ties in ``order`` get distinct places.
    """
    parts = list(partition_by)
    b = df.withColumn("_bkt", bucket)
    counts = b.groupBy(*parts, "_bkt").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = running_counts(counts, parts, ["_bkt"], "_bn").select(
        *parts, "_bkt", F.col("below").alias("_boff"), *([F.col("n").alias(total)] if total else []))
    inside = Window.partitionBy(*parts, "_bkt").orderBy(*order)
    out = b.join(offsets, [*parts, "_bkt"], "inner")
    out = out.withColumn(name, (F.col("_boff") + F.row_number().over(inside) - 1).cast("long"))
    return out.drop("_bkt", "_boff")
