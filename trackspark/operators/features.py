"""Applying saved statistics: imputation, min-max scaling, one-hot flags and target scaling.

Saved statistics are folded into one row and joined by broadcast; that row has a fixed size
(a handful of values per reading), whatever the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.numeric import is_finite, safe_span
from trackspark.spec import DEFAULT_SPEC, TrackSpec


def stats_row(scaler_stats: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: ``median_<c>``, ``lo_<c>``, ``span_<c>`` per reading and ``lo_<t>``, ``span_<t>``
    per target, from a table of ``role, name, median, lo, hi`` (role 'x' readings, 'y' targets).
    """
    aggs = []

    def pick(role: str, name: str, field: str) -> Column:
        return F.max(F.when((F.col("role") == role) & (F.col("name") == name), F.col(field)))

    for c in spec.numerics:
        aggs += [pick("x", c, "median").alias(f"median_{c}"), pick("x", c, "lo").alias(f"lo_{c}"),
                 pick("x", c, "hi").alias(f"hi_{c}")]
    for t in spec.targets:
        aggs += [pick("y", t, "lo").alias(f"lo_{t}"), pick("y", t, "hi").alias(f"hi_{t}")]
    aggs.append(F.min(stat_is_ok(spec).cast("int")).alias("_all_ok"))
    row = scaler_stats.agg(*aggs)
    present = F.lit(True)
    for c in spec.numerics:
        present = present & F.col(f"lo_{c}").isNotNull()
    for t in spec.targets:
        present = present & F.col(f"lo_{t}").isNotNull()
    usable = present & (F.coalesce(F.col("_all_ok"), F.lit(0)) == 1)
    for name in (*spec.numerics, *spec.targets):
        row = row.withColumn(f"span_{name}", safe_span(f"lo_{name}", f"hi_{name}"))
    # Refuse to transform anything with statistics that fail their checks.
    guard = F.when(~usable, F.raise_error(F.lit("scaling statistics failed their checks")))
    # Every range column carries the refusal, as Spark drops columns that a query does not use.
    ranges = [f"{k}_{name}" for name in (*spec.numerics, *spec.targets) for k in ("lo", "span")]
    return row.withColumns({c: F.coalesce(guard.cast("double"), F.col(c)) for c in ranges}).drop("_all_ok")


def stat_is_ok(spec: TrackSpec = DEFAULT_SPEC, target_names: Column | None = None) -> Column:
    """Whether one statistics row can be used: finite ``lo <= hi``, a finite median for
    readings (role 'x'), and a known name for its role."""
    targets = target_names if target_names is not None else F.array(*[F.lit(t) for t in spec.targets])
    finite_range = is_finite("lo") & is_finite("hi") & (F.col("lo") <= F.col("hi"))
    x_ok = (F.col("role") == "x") & is_finite("median") & F.col("name").isin(list(spec.numerics))
    y_ok = (F.col("role") == "y") & F.coalesce(F.array_contains(targets, F.col("name")), F.lit(False))
    return F.coalesce(finite_range & (x_ok | y_ok), F.lit(False))


def with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attaches the one-row statistics table to every row by broadcast."""
    return df.crossJoin(F.broadcast(stats))


def _drop_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    return df.drop(*stats.columns)


def impute_median(rows: DataFrame, stats: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Remaining NULL readings take the saved median, or 0 when there is none."""
    out = with_stats(rows, stats)
    for c in spec.numerics:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"median_{c}"), F.lit(0.0)))
    return _drop_stats(out, stats)


def scaled(c: str) -> Column:
    """(v - lo) / span with the attached statistics, unclipped."""
    return (F.col(c) - F.col(f"lo_{c}")) / F.col(f"span_{c}")


def encode_features(rows: DataFrame, stats: DataFrame, feature_names: Column,
                    spec: TrackSpec = DEFAULT_SPEC, name: str = "features") -> DataFrame:
    """Adds the feature vector named by ``feature_names`` (an array column).

    ``num__<reading>`` entries are scaled readings; ``cat__<category>_<label>`` entries are 1.0
    where the row's label equals ``<label>`` (case-sensitive), else 0.0, so an unseen label gives
    all zeros; an unknown reading fails. Rows must already be imputed.
    """
    out = with_stats(rows, stats)
    scaled_cols = {f"num__{c}": scaled(c) for c in spec.numerics}
    flag_name = F.concat(F.lit(f"cat__{spec.category}_"), F.col(spec.category))

    def entry(n: Column) -> Column:
        e = None
        for key, value in scaled_cols.items():
            e = F.when(n == F.lit(key), value) if e is None else e.when(n == F.lit(key), value)
        unknown = F.raise_error(F.concat(F.lit("no statistics for feature "), n)).cast("double")
        return e.when(n.startswith("num__"), unknown).when(n == flag_name, F.lit(1.0)).otherwise(F.lit(0.0))

    out = out.withColumn(name, F.transform(feature_names, entry))
    return _drop_stats(out, stats)


def scale_targets(rows: DataFrame, stats: DataFrame, spec: TrackSpec = DEFAULT_SPEC,
                  names: tuple[str, str] = ("y_lat", "y_lon")) -> DataFrame:
    """Adds the scaled next-step targets, unclipped."""
    out = with_stats(rows, stats)
    for t, n in zip(spec.targets, names):
        out = out.withColumn(n, scaled(t))
    return _drop_stats(out, stats)


def unscale_target(value: Column, target: str) -> Column:
    """value * span + lo with the attached statistics of ``target``."""
    return value * F.col(f"span_{target}") + F.col(f"lo_{target}")
