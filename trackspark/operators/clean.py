"""Row-level cleaning of observations: category labels, missing readings and impossible positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.numeric import WHITE_SPACE, nan_to_null, within
from trackspark.spec import DEFAULT_SPEC, UNKNOWN_CATEGORY, TrackSpec


def category_label(c: Column | str, unknown: str = UNKNOWN_CATEGORY) -> Column:
    """The trimmed label, with NULL or empty as ``unknown``. Case is kept; 'NA' is a real label."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.btrim(c.cast("string"), F.lit(WHITE_SPACE))
    return F.when(t.isNull() | (t == F.lit("")), F.lit(unknown)).otherwise(t)


def fill_category(df: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Replaces the category column by its label (see ``category_label``)."""
    return df.withColumn(spec.category, category_label(spec.category))


def null_out_of_range(df: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Blanks NaN readings and positions outside their valid ranges; rows are kept.

    Latitude and longitude outside their inclusive bounds become NULL (a longitude above 180 is
    blanked, not wrapped). Other readings only lose NaN; infinities stay.
    """
    out = df
    for c in spec.numerics:
        v = nan_to_null(c)
        if c == spec.lat:
            v = within(v, *spec.lat_range)
        elif c == spec.lon:
            v = within(v, *spec.lon_range)
        out = out.withColumn(c, v)
    return out


def clean_observations(df: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Both cleaning steps: readings blanked as in ``null_out_of_range`` and labels filled."""
    return fill_category(null_out_of_range(df, spec), spec)
