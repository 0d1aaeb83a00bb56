"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.session import shared_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``): root is the smallest
    node that the node reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours to the
    smallest node it sees, then its smaller ones. Both are a combined minimum and a join, so a
    node with very many links never gathers them in one task. Each round is cut off at the
    shared checkpoint folder. Links of a node to itself and empty tables are fine.
    """
    shared_dir(links.sparkSession)
    cur = (links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
           .where("hi != lo").distinct().checkpoint())
    before = _state(cur)
    while before[0]:
        both = cur.select(F.col("hi").alias("n"), F.col("lo").alias("v")).union(cur.select("lo", "hi"))
        least = both.groupBy("n").agg(F.least(F.min("v"), F.col("n")).alias("m"))
        large = both.join(least, "n").where("v > n").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(least.select("hi", F.col("m").alias("lo"))).distinct())
        cur = small.checkpoint()
        after = _state(cur)
        if after == before:
            break
        before = after
    return cur.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        cur.select("lo", "lo").distinct())
