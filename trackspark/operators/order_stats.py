"""Exact order statistics without holding a group in one task.

Values are first counted per distinct value (a map-side combined aggregate, so ties collapse
into one row). The distinct values are cut into ranges of like size at sampled boundaries, and
the ranges' totals give every distinct value the number of values below it, from which exact
percentiles and rank curves follow. Outliers and crowded stretches do not change the ranges' sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.operators.ranking import running_counts
from trackspark.session import shared_dir

# Ranks per generated block when expanding tied values into consecutive ranks.
RANK_BLOCK = 1 << 16


def value_ranks(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups..., value, count, below, n`` per distinct non-null value of each group.

    ``below`` is how many values of the group are strictly smaller; ``n`` is the group's size.
    Values must be finite.
    """
    g = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("count"))
    return counted_ranks(counts, g, value)


def materialize(df: DataFrame) -> DataFrame:
    """Writes a table of distinct-value counts to the shared checkpoint folder and reads it back.

    The statistics read the counts several times; materializing them once keeps the input,
    however costly (such as a scored forecast), from being computed again per branch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def counted_ranks(counts: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """As ``value_ranks``, from a table already holding one row per distinct value with its
    ``count``; lets one aggregate over the data serve several statistics."""
    ranked = running_counts(counts, groups, [value], "count")
    return ranked.select(*groups, value, F.col("count").cast("long").alias("count"), "below", "n")


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
                      counted: bool = False) -> DataFrame:
    """``groups..., q, value`` per group and q: linear interpolation between the order statistics
    at ranks floor(q (n - 1)) and ceil(q (n - 1)), as numpy's default percentile.

    With ``counted``, ``df`` holds one row per distinct value with its ``count``.
    """
    g = list(groups)
    vr = counted_ranks(df, g, value) if counted else value_ranks(df, g, value)
    sizes = vr.select(*g, "n").distinct()
    targets = sizes.select(*g, "n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    targets = targets.withColumn("_h", F.col("q") * (F.col("n") - 1))
    targets = targets.select(*g, "q", "_h", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.floor("_h").cast("long").alias("r")),
        F.struct(F.lit(1).alias("side"), F.ceil("_h").cast("long").alias("r")))).alias("_t")).select(
        *g, "q", "_h", "_t.side", "_t.r")
    hit = vr.join(targets, g, "inner") if g else vr.crossJoin(targets)
    hit = hit.where((F.col("below") <= F.col("r")) & (F.col("r") < F.col("below") + F.col("count")))
    picked = hit.groupBy(*g, "q", "_h").agg(
        F.max(F.when(F.col("side") == 0, F.col(value))).alias("_v0"),
        F.max(F.when(F.col("side") == 1, F.col(value))).alias("_v1"))
    frac = F.col("_h") - F.floor("_h")
    return picked.select(*g, "q", (F.col("_v0") + (F.col("_v1") - F.col("_v0")) * frac).alias("value"))


def wide_percentiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
                     names: Sequence[str], counted: bool = False) -> DataFrame:
    """As ``exact_percentiles``, one column per q named by ``names``; one row per group."""
    long = exact_percentiles(df, groups, value, qs, counted)
    aggs = [F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(n) for q, n in zip(qs, names)]
    if groups:
        return long.groupBy(*groups).agg(*aggs)
    return long.agg(*aggs)


def rank_curve(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups..., rank, value, n``: every value of each group in ascending order with ranks
    1..n; tied values take consecutive ranks. Large ties are expanded in blocks of ranks."""
    g = list(groups)
    vr = value_ranks(df, g, value)
    blocks = vr.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      F.floor((F.col("count") - 1) / F.lit(RANK_BLOCK)).cast("long"))))
    first = F.col("below") + F.col("_k") * F.lit(RANK_BLOCK) + 1
    last = F.least(F.col("below") + F.col("count"), first + F.lit(RANK_BLOCK - 1))
    ranks = blocks.select(*g, value, "n", F.explode(F.sequence(first, last)).alias("rank"))
    return ranks.select(*g, "rank", value, "n")
