"""Numeric column expressions: parsing text, NaN handling, finiteness and range checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")

# Plain decimal numbers with an optional exponent, or an infinity; anything else is unparsable.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+-]?(inf|infinity)$"


# Characters trimmed from text fields: space, tab, line breaks and form feeds.
WHITE_SPACE = " \t\n\v\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite; never NULL."""
    c = _col(c)
    return F.coalesce((c > F.lit(NEG_INF)) & (c < F.lit(POS_INF)), F.lit(False))


def within(c: Column | str, lo: float, hi: float) -> Column:
    """The value when it lies in [lo, hi], else NULL (NaN and NULL give NULL)."""
    c = _col(c)
    return F.when(c.between(F.lit(lo), F.lit(hi)), c)


def parse_decimal(text: Column | str) -> Column:
    """Parses trimmed text as a double: decimals, exponents and infinities; anything else is NULL.

    Spark's own cast would also accept suffixes such as ``1d``; those are rejected here.
    """
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN)
    return F.when(ok, t.try_cast("double"))


def clean_reading(c: Column | str) -> Column:
    """A numeric reading with NaN as missing."""
    return nan_to_null(c)


def safe_span(lo: Column | str, hi: Column | str) -> Column:
    """hi - lo, or 1 when that is 0, so a constant column scales to 0 instead of dividing by 0."""
    span = _col(hi) - _col(lo)
    return F.when(span == 0, F.lit(1.0)).otherwise(span)
