"""Reference SQL (DuckDB dialect) for the profile jobs, over views named after the tables."""

READINGS = ("lat", "lon", "wind", "pres", "dist2land")


def _nn(c: str) -> str:
    """NULL for NaN, else the value."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _fin(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END"


DATASET_OVERVIEW_SQL = f"""SELECT count(*) AS points, count(DISTINCT sid) AS storms,
  avg({_nn('lat')}) AS mean_lat, avg({_nn('lon')}) AS mean_lon FROM track_points"""

DISTINCT_TRACKS_SQL = "SELECT DISTINCT sid FROM track_points"

FIRST_N_TRACKS_SQL = """SELECT obs_id, sid, time, lat, lon FROM track_points
WHERE sid IN (SELECT DISTINCT sid FROM track_points ORDER BY sid LIMIT 500)"""

PREVIEW_ROWS_SQL = """SELECT CAST(row_number() OVER (ORDER BY sid, time NULLS LAST, obs_id) AS INTEGER) AS rank,
  obs_id, sid, time, lat, lon, wind, pres, dist2land, basin
FROM track_points ORDER BY sid, time NULLS LAST, obs_id LIMIT 5"""

PROFILE_VALUE_COUNTS_SQL = """SELECT 'basin' AS "column", basin AS value, count(*) AS count FROM track_points GROUP BY basin
UNION ALL SELECT 'sid', sid, count(*) FROM track_points GROUP BY sid"""

PROFILE_DUPLICATES_SQL = """SELECT obs_id, sid, time, lat, lon, wind, pres, dist2land, basin, received_at, count(*) AS count
FROM track_points GROUP BY ALL HAVING count(*) > 1"""

TRACK_POLYLINES_SQL = """WITH d AS (SELECT DISTINCT * FROM track_points)
SELECT sid, count(*) AS n, list([lat, lon] ORDER BY time NULLS LAST, obs_id) AS points
FROM d WHERE isfinite(lat) AND lat BETWEEN -90 AND 90 AND isfinite(lon) AND lon BETWEEN -180 AND 180
GROUP BY sid"""

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
  count_if({c} IS NULL OR isnan({c})) AS missing, count_if(isinf({c})) AS infinite,
  count_if({c} = 0) AS zeros, count(DISTINCT {_nn(c)}) AS "distinct",
  min({_fin(c)}) AS min, max({_fin(c)}) AS max, avg({_fin(c)}) AS mean, stddev_samp({_fin(c)}) AS std,
  CASE WHEN count({_fin(c)}) >= 3 AND var_pop({_fin(c)}) > 0 THEN skewness({_fin(c)}) END AS skewness,
  CASE WHEN count({_fin(c)}) >= 4 AND var_pop({_fin(c)}) > 0 THEN kurtosis({_fin(c)}) END AS kurtosis,
  quantile_cont({_fin(c)}, 0.05) AS p05, quantile_cont({_fin(c)}, 0.25) AS p25,
  quantile_cont({_fin(c)}, 0.5) AS p50, quantile_cont({_fin(c)}, 0.75) AS p75,
  quantile_cont({_fin(c)}, 0.95) AS p95
FROM track_points""" for c in READINGS)

PROFILE_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT {c} AS x FROM track_points WHERE isfinite({c})),
  r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
  g AS (SELECT CAST(b AS INTEGER) AS bucket FROM r, range(0, CASE WHEN r.hi = r.lo THEN 1 ELSE 10 END) t(b)),
  c AS (SELECT CAST(CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((x - r.lo) / (r.hi - r.lo) * 10), 9) END AS INTEGER) AS bucket,
               count(*) AS n FROM v, r GROUP BY 1)
  SELECT '{c}' AS "column", g.bucket,
    CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + g.bucket * ((r.hi - r.lo) / 10) END AS lo,
    CASE WHEN r.hi = r.lo THEN r.hi WHEN g.bucket = 9 THEN r.hi ELSE r.lo + (g.bucket + 1) * ((r.hi - r.lo) / 10) END AS hi,
    coalesce(c.n, 0) AS count
  FROM g CROSS JOIN r LEFT JOIN c ON c.bucket = g.bucket)""" for c in READINGS)

_PAIRS = [(a, b) for i, a in enumerate(READINGS) for b in READINGS[i + 1:]]
PROFILE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT {a} AS va, {b} AS vb FROM track_points WHERE isfinite({a}) AND isfinite({b})),
  rk AS (SELECT va, vb,
    (rank() OVER (ORDER BY va) + count(*) OVER (PARTITION BY va) - 1 + rank() OVER (ORDER BY va)) / 2.0 AS ra,
    (rank() OVER (ORDER BY vb) + count(*) OVER (PARTITION BY vb) - 1 + rank() OVER (ORDER BY vb)) / 2.0 AS rb
    FROM v)
  SELECT '{a}' AS a, '{b}' AS b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND stddev_pop(va) > 0 AND stddev_pop(vb) > 0 THEN corr(va, vb) END AS pearson,
    CASE WHEN count(*) >= 2 AND stddev_pop(va) > 0 AND stddev_pop(vb) > 0 THEN corr(ra, rb) END AS spearman
  FROM rk)""" for a, b in _PAIRS)
