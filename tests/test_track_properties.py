"""Properties of the track jobs: results do not depend on how long tracks are cut up."""

import os

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from trackspark.operators import split
from trackspark.plans import tracks, tracks_sql
from trackspark.spec import TrackSpec


def test_windows_do_not_depend_on_chunks_or_blocks(spark):
    # Two-row chunks of all but the shortest tracks and 16-row blocks put many chunk and block edges inside them.
    root = os.path.join(data_dir(), "sf0.001")
    spec = TrackSpec(chunk_seconds=6 * 3600, chunk_rows=32, block_rows=16)
    assert_same(tracks.sliding_windows(spark, root, spec), duck(root), tracks_sql.SLIDING_WINDOWS_SQL)
    assert_same(tracks.interpolate_tracks(spark, root, spec), duck(root), tracks_sql.INTERPOLATE_TRACKS_SQL)


def test_split_sizes_and_disjointness(spark):
    root = os.path.join(data_dir(), "sf0.01")
    s = tracks.split_by_track(spark, root).collect()
    n = len(s)
    counts = {k: sum(1 for r in s if r["split"] == k) for k in ("train", "val", "test")}
    assert counts["train"] == int(0.7 * n) and counts["val"] == int(0.15 * n)
    assert counts["test"] == n - counts["train"] - counts["val"]
    assert len({r["sid"] for r in s}) == n
    again = {r["sid"]: r["split"] for r in tracks.split_by_track(spark, root).collect()}
    assert again == {r["sid"]: r["split"] for r in s}


def test_split_fails_without_train(spark):
    keys = spark.createDataFrame([("a",)], "sid string")
    try:
        split.split_by_track(keys).collect()
    except Exception as e:
        assert "train split is empty" in str(e)
    else:
        raise AssertionError("an empty train split must fail")
