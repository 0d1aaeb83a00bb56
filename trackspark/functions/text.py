"""Display labels for case studies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(c: Column | str, digits: int) -> Column:
    """The value to ``digits`` decimals, correctly rounded from the stored double, ties to even.

    Spark's ``format_number`` rounds the exact binary value half-to-even; its digit grouping is
    removed. ``format_string('%.1f')`` would round the shortest decimal form half-up instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.format_number(c, digits), ",", "")


def case_label(sample_id: Column, lat: Column, lon: Column) -> Column:
    """'Case Study #<id> (Start: <lat>, <lon>)' with one decimal."""
    return F.concat(F.lit("Case Study #"), sample_id.cast("string"), F.lit(" (Start: "),
                    fixed(lat, 1), F.lit(", "), fixed(lon, 1), F.lit(")"))


def point_label(lat: Column, lon: Column) -> Column:
    """'<lat>, <lon>' with two decimals."""
    return F.concat(fixed(lat, 2), F.lit(", "), fixed(lon, 2))
