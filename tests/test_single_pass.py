"""Costly rows are gone through once, however often the small tables made from them are read."""

import re

from pyspark.sql import functions as F

from trackspark.operators import split, tracks
from trackspark.operators.clean import clean_observations
from trackspark.plans.tracks import _labelled_storms
from trackspark.spec import DEFAULT_SPEC


def _counted(spark, n):
    """Made-up tracks of ten rows each, and a counter of the rows worked out so far."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    rows = spark.range(n).select(
        F.col("id").alias("obs_id"), F.floor(F.col("id") / 10).cast("string").alias("sid"),
        F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_interval(0, 0, 0, id)").alias("time"),
        *[(F.col("id") % 50).cast("double").alias(c) for c in DEFAULT_SPEC.numerics],
        F.concat(F.lit("B"), F.col("id") % 3).alias("basin"))
    return rows.mapInArrow(count, rows.schema), seen


def test_storms_are_worked_out_once(spark):
    rows, seen = _counted(spark, 300)
    storms = _labelled_storms(tracks.order_tracks(clean_observations(rows)))
    before = seen.value
    assert split.split_by_track(storms).count() == split.track_index(storms).count() == 30
    assert seen.value == before > 0


def test_filled_rows_are_not_sorted_again(spark):
    """The position after a row comes from its neighbours, not from another window over the filled rows."""
    rows, _ = _counted(spark, 300)
    plan = tracks.filled_tracks(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in plan and not re.search(r"windowspecdefinition\([^)]*_rn#\d+ ASC", plan)


def test_short_tracks_are_brought_together_once(spark):
    """Dropping copies, ranking and filling find a short track's rows in one place, without a summary to join."""
    rows, _ = _counted(spark, 300)
    plan = tracks.filled_tracks(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
