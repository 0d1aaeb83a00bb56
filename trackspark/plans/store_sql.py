"""Reference SQL (DuckDB dialect) for the window-store jobs, over views named after the tables."""

_FINITE = "coalesce(isfinite({v}), false)"
_ALL_FINITE = ("(len({a}) > 0 AND list_bool_and(list_transform({a}, lambda v: coalesce(isfinite(v), false))))")

# Distinct windows whose inputs, target and anchor are all present and finite.
VALID_CTE = f"""valid AS (
  SELECT DISTINCT window_id, split, sid, pos, x, y, last_lat, last_lon FROM window_samples
  WHERE {_ALL_FINITE.format(a='flatten(x)')} AND {_ALL_FINITE.format(a='y')}
    AND {_FINITE.format(v='last_lat')} AND {_FINITE.format(v='last_lon')}
)"""

# Target ranges of the saved statistics.
TARGET_CTE = """ys AS (
  SELECT max(CASE WHEN role = 'y' AND name = 'delta_lat' THEN lo END) AS lo_a,
         max(CASE WHEN role = 'y' AND name = 'delta_lat' THEN CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END END) AS sp_a,
         max(CASE WHEN role = 'y' AND name = 'delta_lon' THEN lo END) AS lo_b,
         max(CASE WHEN role = 'y' AND name = 'delta_lon' THEN CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END END) AS sp_b
  FROM scaler_stats
)"""

TRUTH_CTE = f"""{VALID_CTE}, {TARGET_CTE}, truth AS (
  SELECT v.*, last_lat + (CAST(y[1] AS DOUBLE) * sp_a + lo_a) AS true_lat,
         last_lon + (CAST(y[2] AS DOUBLE) * sp_b + lo_b) AS true_lon
  FROM valid v CROSS JOIN ys
)"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(2 * 6371.0 * asin(sqrt(least(greatest({a}, 0.0), 1.0))))"


FILTER_FINITE_WINDOWS_SQL = f"WITH {VALID_CTE} SELECT * FROM valid"

SAMPLE_INDEX_SQL = f"""WITH {VALID_CTE}
SELECT window_id, split, row_number() OVER (PARTITION BY split ORDER BY sid, pos, window_id) - 1 AS sample_id
FROM valid"""

NEXT_POSITION_TRUTH_SQL = f"WITH {TRUTH_CTE} SELECT window_id, sid, pos, true_lat, true_lon FROM truth"

SPLIT_SUMMARY_SQL = f"""WITH {VALID_CTE}, d AS (SELECT DISTINCT window_id, split, sid FROM window_samples)
SELECT d.split, count(DISTINCT d.sid) AS storms, count(*) AS windows,
  count(v.window_id) AS valid_windows
FROM d LEFT JOIN valid v ON v.window_id = d.window_id GROUP BY d.split"""

FINITE_AUDIT_SQL = f"""WITH {VALID_CTE}, d AS (SELECT DISTINCT window_id, split FROM window_samples)
SELECT d.split, count(*) AS total, count(*) - count(v.window_id) AS invalid,
  count(*) - count(v.window_id) = 0 AS all_finite
FROM d LEFT JOIN valid v ON v.window_id = d.window_id GROUP BY d.split"""

PERSISTENCE_FORECAST_SQL = f"""WITH {TRUTH_CTE}
SELECT window_id, last_lat AS pred_lat, last_lon AS pred_lon,
  {_haversine('true_lat', 'true_lon', 'last_lat', 'last_lon')} AS error_km
FROM truth WHERE split = 'test'"""

STEP_DISTANCE_KM_SQL = f"""WITH {TRUTH_CTE}
SELECT window_id, split, {_haversine('last_lat', 'last_lon', 'true_lat', 'true_lon')} AS km FROM truth"""

UNSCALE_HISTORY_SQL = f"""WITH {VALID_CTE}, xs AS (
  SELECT max(CASE WHEN role = 'x' AND name = 'lat' THEN lo END) AS lo_lat,
         max(CASE WHEN role = 'x' AND name = 'lat' THEN CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END END) AS sp_lat,
         max(CASE WHEN role = 'x' AND name = 'lon' THEN lo END) AS lo_lon,
         max(CASE WHEN role = 'x' AND name = 'lon' THEN CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END END) AS sp_lon
  FROM scaler_stats
), ix AS (
  SELECT list_position(feature_names, 'num__lat') AS i_lat, list_position(feature_names, 'num__lon') AS i_lon
  FROM store_meta
)
SELECT window_id,
  list_transform(x, lambda r: CAST(r[i_lat] AS DOUBLE) * sp_lat + lo_lat) AS history_lat,
  list_transform(x, lambda r: CAST(r[i_lon] AS DOUBLE) * sp_lon + lo_lon) AS history_lon
FROM valid CROSS JOIN xs CROSS JOIN ix"""

LOOKUP_SAMPLES_SQL = f"""WITH {VALID_CTE}, n AS (
  SELECT *, row_number() OVER (ORDER BY sid, pos, window_id) - 1 AS sample_id FROM valid WHERE split = 'test'
)
SELECT sample_id, window_id, sid, pos, last_lat, last_lon FROM n WHERE sample_id IN (0, 1, 2, 3, 4)"""

VALIDATE_WINDOW_STORE_SQL = """WITH m AS (
  SELECT n_in, len(feature_names) AS nf, len(target_names) AS nt FROM store_meta
), r AS (
  SELECT split, count(*) AS rows, count(DISTINCT window_id) AS windows FROM window_samples GROUP BY split
), d AS (
  SELECT DISTINCT window_id, split, x, y, last_lat, last_lon FROM window_samples
), c AS (
  SELECT split,
    count_if(len(x) <> n_in OR NOT list_bool_and(list_transform(x, lambda s: coalesce(len(s) = nf, false)))
             OR len(y) <> nt) AS bad_shape,
    count_if(NOT coalesce(list_bool_and(list_transform(flatten(x), lambda v: coalesce(isfinite(v), false))), true)
             OR NOT coalesce(list_bool_and(list_transform(y, lambda v: coalesce(isfinite(v), false))), true)) AS non_finite,
    count_if(NOT (coalesce(isfinite(last_lat), false) AND coalesce(isfinite(last_lon), false))) AS no_anchor
  FROM d CROSS JOIN m GROUP BY split
)
SELECT r.split, r.rows, r.windows, r.rows - r.windows AS repeated, c.bad_shape, c.non_finite, c.no_anchor
FROM r JOIN c ON r.split = c.split"""

CHECK_FEATURE_STATS_SQL = """SELECT role, name, median, lo, hi,
  CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END AS span,
  coalesce(isfinite(lo) AND isfinite(hi) AND lo <= hi AND (
    (role = 'x' AND isfinite(median) AND name IN ('lat', 'lon', 'wind', 'pres', 'dist2land'))
    OR (role = 'y' AND list_contains((SELECT target_names FROM store_meta), name))), false) AS ok
FROM scaler_stats"""
