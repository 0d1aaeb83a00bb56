"""The window table of a feed: new windows replace those of changed storms only."""

import os
import tempfile

from pyspark.sql import functions as F

from trackspark.operators import features
from trackspark.sources.store import meta_row
from trackspark.sources.tables import read_table
from trackspark.spec import DEFAULT_SPEC
from trackspark.streaming.windows import refresh_windows


def _hours(spark, sid, first, last):
    """Made-up hourly observations of one storm."""
    n = F.col("id")
    return spark.range(first, last).select(
        (n + 1000 * ord(sid)).alias("obs_id"), F.lit(sid).alias("sid"),
        F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, id)").alias("time"), n.cast("double").alias("lat"),
        *[(n % 7).cast("double").alias(c) for c in DEFAULT_SPEC.numerics[1:]], F.lit("NA").alias("basin"),
        F.expr("TIMESTAMP'2024-02-01 00:00:00'").alias("received_at"))


def test_windows_of_other_storms_are_not_written_again(spark, sf_small):
    stats, meta = features.stats_row(read_table(spark, sf_small, "scaler_stats")), meta_row(read_table(spark, sf_small, "store_meta"))
    base = tempfile.mkdtemp(prefix="refresh-")

    def deliver(*parts):
        for part in parts:
            part.write.mode("append").parquet(os.path.join(base, "feed"))
        found = refresh_windows(spark, os.path.join(base, "feed"), os.path.join(base, "out"), stats, meta).windows
        rows = found.select("sid", "pos").collect()
        return {s: sorted(r.pos for r in rows if r.sid == s) for s in "ab"}, set(found.inputFiles())

    first, files = deliver(_hours(spark, "a", 0, 15), _hours(spark, "b", 0, 15))
    assert first == {"a": [9, 10, 11, 12], "b": [9, 10, 11, 12]}
    second, more = deliver(_hours(spark, "b", 15, 17))
    assert second == {"a": [9, 10, 11, 12], "b": [9, 10, 11, 12, 13, 14]}
    assert files < more
