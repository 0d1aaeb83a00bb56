"""Per-track ordering, gap filling and next-step targets, split over bounded groups.

A track is the rows of one key ordered by time (missing times last), then by the tiebreak
column; ``pos`` counts its distinct rows from 0. One storm may hold a large share of all rows, so
no step groups such a track into one task. Instead long tracks are cut into chunks:

1. repeated deliveries are dropped, the rows of long tracks are sorted and cut into chunks of few
   rows, and each row gets its rank inside its chunk;
2. a small per-chunk summary (row count, first and last valid value of each reading) is scanned
   per track to give every chunk its row offset and the nearest valid values before and after it;
3. the summary is joined back on ``(key, chunk)``, so the large side keeps its partitioning, and
   each row is filled from its own chunk or, at the chunk's edges, from the summary. The same two
   neighbours give the filled position of the row after it.

With circular longitudes a track keeps its direction over the dateline: each valid longitude moves by
the turns that bring it nearest to the one before. Rows count turns inside their chunk, the
summary counts those between chunks, and step 3 adds the two.

The summary has one row per track and chunk, so it is far smaller than the rows. A short track is one
chunk without neighbours: its rows are brought together once and need neither summary nor join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.operators.clean import clean_observations
from trackspark.session import shared_dir
from trackspark.spec import DEFAULT_SPEC, NULL_TIME_CHUNK, TrackSpec

CHUNK = "_chunk"
RN = "_rn"
TURNED = "_turned"
#: Chunks that ``chunk_rows`` rows of a long track are cut into.
PARTS = 16


def _q(name: str) -> str:
    return f"`{name}`"


def _moment(spec: TrackSpec) -> Column:
    """Microseconds that grow with time. Times without a zone count as written, whatever the session's
    zone, as its clock changes would disturb their order."""
    t = F.col(spec.time)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    written = seconds * 1_000_000 + (F.expr(f"extract(SECOND FROM {_q(spec.time)})") * 1_000_000).cast("long")
    return F.when(F.typeof(t) == "timestamp_ntz", written).otherwise(F.unix_micros(t.cast("timestamp")))


def chunk_of(spec: TrackSpec) -> Column:
    """Time chunk of a row: a non-decreasing function of time, with missing times last."""
    return F.coalesce(F.floor(_moment(spec) / F.lit(spec.chunk_seconds * 1_000_000)).cast("long"),
                      F.lit(NULL_TIME_CHUNK).cast("long"))


def _chunk_window(spec: TrackSpec) -> Window:
    return Window.partitionBy(spec.key, CHUNK).orderBy(
        F.col(spec.time).asc_nulls_last(), F.col(spec.tiebreak).asc())


def _chunk_window_sql(spec: TrackSpec) -> str:
    return (f"PARTITION BY {_q(spec.key)}, {_q(CHUNK)} "
            f"ORDER BY {_q(spec.time)} ASC NULLS LAST, {_q(spec.tiebreak)} ASC")


def _by_length(obs: DataFrame, spec: TrackSpec) -> tuple[DataFrame, DataFrame | None]:
    """The distinct rows of short tracks, and those of tracks with more than ``chunk_rows`` rows, if any, with their chunk.

    Copies count for a track's length, so each short track is small enough to be brought together at once,
    and all later steps find its rows in one place.
    """
    shared_dir(obs.sparkSession)
    long = obs.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > spec.chunk_rows).select(spec.key).checkpoint()
    if long.isEmpty():
        return _one_chunk(obs, spec), None
    # At most one in chunk_rows rows brings a long track's key, so the keys are few.
    long = F.broadcast(long)
    order = [F.col(spec.key), F.col(spec.time).asc_nulls_last(), F.col(spec.tiebreak)]
    rows = obs.join(long, spec.key, "left_semi").distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.floor(F.monotonically_increasing_id() / max(1, spec.chunk_rows // PARTS)).cast("long")
    # Stored, as another run of the same plan could sort the rows into other tasks.
    return _one_chunk(obs.join(long, spec.key, "left_anti"), spec), rows.withColumn(CHUNK, place).checkpoint()


def _one_chunk(obs: DataFrame, spec: TrackSpec) -> DataFrame:
    return obs.repartition(spec.key).distinct().withColumn(CHUNK, F.lit(0).cast("long"))


def cut_tracks(obs: DataFrame, spec: TrackSpec) -> DataFrame:
    """The distinct rows with their chunk: numbers that never decrease along a track.

    A track of at most ``chunk_rows`` rows is one chunk. The rows of all longer ones are sorted once, over
    many tasks, and cut every ``chunk_rows / PARTS`` rows, so a chunk stays small however densely a
    storm reports.
    """
    short, long = _by_length(obs, spec)
    return short if long is None else short.unionByName(long)


def _ranked(rows: DataFrame, spec: TrackSpec) -> DataFrame:
    return rows.withColumn(RN, F.row_number().over(_chunk_window(spec)))


def rank_in_chunks(obs: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds the chunk and the 1-based rank in it; copies of one tiebreak value count once.

    Copies share every value, so a distinct over whole rows keeps one of each. In long tracks it is
    combined map-side before the rows are shuffled by chunk, so one observation delivered very many
    times never piles its copies into a single task.
    """
    return _ranked(cut_tracks(obs, spec), spec)


def _valid_struct(c: str, rank: Column) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(rank.alias("r"), F.col(c).alias("v")))


def _interpolate(pos: Column, prev: Column, nxt: Column) -> Column:
    """Linear in position between two (p, v) structs; the nearer edge value past either end."""
    v0, p0, v1, p1 = prev["v"], prev["p"], nxt["v"], nxt["p"]
    return (F.when(prev.isNotNull() & nxt.isNotNull(), v0 + (v1 - v0) * (pos - p0) / (p1 - p0))
            .when(prev.isNotNull(), v0)
            .when(nxt.isNotNull(), v1))


def _global(struct_col: Column, offset: Column) -> Column:
    return F.when(struct_col.isNotNull(),
                  F.struct((offset + struct_col["r"] - 1).alias("p"), struct_col["v"].alias("v")))


def _turn(lon: Column, before: Column) -> Column:
    """Degrees, in whole turns, that bring ``lon`` nearest to ``before``; 0 where one is missing."""
    return F.coalesce(-360.0 * F.floor((lon - before + 180) / 360), F.lit(0.0))


def unwrap_chunks(ranked: DataFrame, spec: TrackSpec) -> DataFrame:
    """Moves longitudes by whole turns so that no step inside a chunk exceeds half a turn."""
    w, lon = _chunk_window(spec), F.col(spec.lon)
    before = F.last(lon, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    steps = ranked.withColumn(TURNED, F.when(lon.isNotNull(), _turn(lon, before)))
    return steps.withColumn(spec.lon, lon + F.sum(TURNED).over(w.rowsBetween(Window.unboundedPreceding, 0))).drop(TURNED)


def _turn_chunks(chunks: DataFrame, spec: TrackSpec, in_order: Window) -> DataFrame:
    """Adds the turns of each chunk against the track's first one, and moves its edge longitudes by them."""
    first, last = (f"_{k}_{spec.lon}" for k in ("fv", "lv"))
    before = F.last(F.col(last)["v"], ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn(TURNED, _turn(F.col(first)["v"], before))
    chunks = chunks.withColumn(TURNED, F.sum(TURNED).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    for c in (first, last):
        chunks = chunks.withColumn(c, _turned_struct(c, "p"))
    return chunks


def _turned_struct(name: str, place: str) -> Column:
    c = F.col(name)
    return F.when(c.isNotNull(), F.struct(c[place].alias(place), (c["v"] + F.col(TURNED)).alias("v")))


@dataclass
class Tracks:
    """Ordered observation rows and the per-chunk summary of long tracks.

    ``short``: one row per distinct observation of the tracks that are one chunk, with ``_rn``, in-chunk
    neighbour structs and the track's totals. ``rows``: the same for long tracks, with ``_chunk`` and without
    totals. ``chunks``: one row per long track and chunk with offsets, edge values and totals. Both are
    None when no track is long.
    """

    short: DataFrame
    rows: DataFrame | None
    chunks: DataFrame | None
    spec: TrackSpec


def _with_neighbours(ranked: DataFrame, spec: TrackSpec) -> DataFrame:
    """Adds the nearest valid value up to each row and after it, inside its chunk."""
    wsql = _chunk_window_sql(spec)
    to_here = _chunk_window(spec).rowsBetween(Window.unboundedPreceding, 0)
    rows = ranked.withColumns({f"_sv_{c}": _valid_struct(c, F.col(RN)) for c in spec.numerics})
    # All neighbours in one projection, so that the rows of a chunk are gone through once.
    rows = rows.withColumns(
        {f"_pr_{c}": F.last(F.when(F.col(c).isNotNull(), F.col(RN)), ignorenulls=True).over(to_here) for c in spec.numerics}
        | {f"_px_{c}": F.last(c, ignorenulls=True).over(to_here) for c in spec.numerics}
        | {f"_nv_{c}": F.expr(f"lead(`_sv_{c}`) IGNORE NULLS OVER ({wsql})") for c in spec.numerics})
    rows = rows.withColumns({f"_pv_{c}": F.when(F.col(f"_pr_{c}").isNotNull(), F.struct(
        F.col(f"_pr_{c}").alias("r"), F.col(f"_px_{c}").alias("v"))) for c in spec.numerics})
    return rows.drop(*[f"_{k}_{c}" for c in spec.numerics for k in ("sv", "pr", "px")])


def order_tracks(obs: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> Tracks:
    """Ranks cleaned observations in their tracks and summarises each chunk of long ones (steps 1 and 2)."""
    short, long = (rows if rows is None else _ranked(rows, spec) for rows in _by_length(obs, spec))
    if spec.circular:
        short, long = (rows if rows is None else unwrap_chunks(rows, spec) for rows in (short, long))
    whole = _chunk_window(spec).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    short = _with_neighbours(short.withColumns({"_ntrack": F.count(F.lit(1)).over(whole), "_labelled": _has_steps(
        F.count(F.lit(1)).over(whole), F.count(spec.lat).over(whole), F.count(spec.lon).over(whole))}), spec)
    if long is None:
        return Tracks(short, None, None, spec)
    return Tracks(short, _with_neighbours(long, spec), _summary(long, spec), spec)


def _has_steps(rows: Column, lats: Column, lons: Column) -> Column:
    """Whether a track yields labelled rows: two observations, and a latitude and a longitude anywhere."""
    return (rows >= 2) & (lats > 0) & (lons > 0)


def _summary(ranked: DataFrame, spec: TrackSpec) -> DataFrame:
    """One row per track and chunk: row offset, nearest valid values before and after it, and the track's totals."""
    # Ranks and values apart, as a hash aggregate cannot keep structs.
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in spec.numerics:
        rank = F.when(F.col(c).isNotNull(), F.col(RN))
        aggs += [F.min(rank).alias(f"_fr_{c}"), F.min_by(c, rank).alias(f"_fx_{c}"),
                 F.max(rank).alias(f"_lr_{c}"), F.max_by(c, rank).alias(f"_lx_{c}")]
    chunks = ranked.groupBy(spec.key, CHUNK).agg(*aggs)

    ws = Window.partitionBy(spec.key).orderBy(CHUNK)
    wsd = Window.partitionBy(spec.key).orderBy(F.col(CHUNK).desc())
    before = Window.unboundedPreceding
    chunks = chunks.withColumns({"_off": F.coalesce(F.sum("_n").over(ws.rowsBetween(before, -1)), F.lit(0)),
                                 "_ntrack": F.sum("_n").over(Window.partitionBy(spec.key))})
    chunks = chunks.withColumns({
        f"_{k}v_{c}": F.when(F.col(f"_{k}r_{c}").isNotNull(), F.struct(
            (F.col("_off") + F.col(f"_{k}r_{c}") - 1).alias("p"), F.col(f"_{k}x_{c}").alias("v")))
        for c in spec.numerics for k in ("f", "l")})
    if spec.circular:
        chunks = _turn_chunks(chunks, spec, ws)
    chunks = chunks.withColumns(
        {f"_pb_{c}": F.last(f"_lv_{c}", ignorenulls=True).over(ws.rowsBetween(before, -1)) for c in spec.numerics}
        | {f"_na_{c}": F.last(f"_fv_{c}", ignorenulls=True).over(wsd.rowsBetween(before, -1)) for c in spec.numerics})
    lats, lons = (F.count(f"_fv_{c}").over(Window.partitionBy(spec.key)) for c in (spec.lat, spec.lon))
    chunks = chunks.withColumn("_labelled", _has_steps(F.col("_ntrack"), lats, lons))
    keep = [spec.key, CHUNK, "_off", "_ntrack", "_labelled", *([TURNED] if spec.circular else [])]
    keep += [f"_{k}_{c}" for c in spec.numerics for k in ("pb", "na")]
    return chunks.select(*keep)


def storms(tracks: Tracks) -> DataFrame:
    """One row per track: ``n_rows`` distinct observations and whether it yields labelled rows."""
    key, totals = tracks.spec.key, ["_ntrack", "_labelled"]
    found = tracks.short.where(F.col(RN) == 1).select(key, *totals)
    if tracks.chunks is not None:
        found = found.unionByName(tracks.chunks.select(key, *totals).distinct())
    return found.select(key, F.col("_ntrack").alias("n_rows"), F.col("_labelled").alias("labelled"))


def fill_tracks(tracks: Tracks, chunk_extra: DataFrame | None = None) -> DataFrame:
    """Joins the chunk summary back and fills every reading (step 3).

    Output: the observation columns with readings filled, ``raw_<reading>`` with the values
    before filling, ``pos``, ``n_rows`` (distinct rows of the track), ``labelled_track``, and the
    next-step targets (NULL where a row has no next row or the track has no valid position).
    ``chunk_extra`` may carry more per-track columns keyed by the track key (such as a split);
    for long tracks it is joined to the small summary, never to the rows.
    """
    spec, short, chunks = tracks.spec, tracks.short, tracks.chunks
    if chunk_extra is not None:
        short = short.join(chunk_extra, spec.key, "left")
    # Nothing lies before or after the only chunk of a track.
    edges = {f"_{k}_{c}": F.lit(None).cast("struct<p: bigint, v: double>") for c in spec.numerics for k in ("pb", "na")}
    filled = _fill(short.withColumns({"_off": F.lit(0).cast("long"), **({TURNED: F.lit(0.0)} if spec.circular else {}), **edges}), spec)
    if chunks is None:
        return filled
    if chunk_extra is not None:
        chunks = chunks.join(chunk_extra, spec.key, "left")
    return filled.unionByName(_fill(tracks.rows.join(chunks, [spec.key, CHUNK], "inner"), spec))


def _fill(joined: DataFrame, spec: TrackSpec) -> DataFrame:
    """Fills the readings of rows that know their neighbours, their chunk's edges and their track's totals."""
    if spec.circular:
        joined = joined.withColumns({f"_{k}_{spec.lon}": _turned_struct(f"_{k}_{spec.lon}", "r") for k in ("pv", "nv")}
                                    | {spec.lon: F.col(spec.lon) + F.col(TURNED)}).drop(TURNED)
    out = joined.withColumn("pos", (F.col("_off") + F.col(RN) - 1).cast("long"))
    # The nearest valid values up to each row and after it.
    out = out.withColumns(
        {f"_pv_{c}": F.coalesce(_global(F.col(f"_pv_{c}"), F.col("_off")), F.col(f"_pb_{c}")) for c in spec.numerics}
        | {f"_nv_{c}": F.coalesce(_global(F.col(f"_nv_{c}"), F.col("_off")), F.col(f"_na_{c}")) for c in spec.numerics}
        | {f"raw_{c}": F.col(c) for c in spec.numerics})
    out = out.withColumns({c: F.coalesce(c, _interpolate(F.col("pos"), F.col(f"_pv_{c}"), F.col(f"_nv_{c}")))
                           for c in spec.numerics})
    following = F.col("pos") + 1
    targets = {}
    for c, t in zip((spec.lat, spec.lon), spec.targets):
        prev, nxt = F.col(f"_pv_{c}"), F.col(f"_nv_{c}")
        value = F.when(nxt["p"] == following, nxt["v"]).otherwise(_interpolate(following, prev, nxt))
        targets[t] = F.when(following < F.col("_ntrack"), value - F.col(c))
    out = out.withColumns(targets)
    out = out.withColumnRenamed("_ntrack", "n_rows").withColumnRenamed("_labelled", "labelled_track")
    helper = [f"_{k}_{c}" for c in spec.numerics for k in ("pv", "nv", "pb", "na")] + ["_off"]
    return out.drop(*helper)


def labelled(filled: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with both next-step targets: every row but a track's last, in tracks with positions."""
    t_lat, t_lon = spec.targets
    return filled.where(F.col(t_lat).isNotNull() & F.col(t_lon).isNotNull())


def filled_tracks(points: DataFrame, spec: TrackSpec = DEFAULT_SPEC) -> DataFrame:
    """Cleans raw observations and fills their tracks in one go (see ``fill_tracks``)."""
    return fill_tracks(order_tracks(clean_observations(points, spec), spec))
