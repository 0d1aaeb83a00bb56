"""Reference SQL (DuckDB dialect) for the track jobs, over views named after the tables.

Each constant states what one job in ``trackspark.plans.tracks`` returns, written the plain
single-machine way (whole-track windows), so the distributed plan can be checked against it.
"""

from __future__ import annotations

READINGS = ("lat", "lon", "wind", "pres", "dist2land")


def _fill(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} "
            f"WHEN {c}_p0 IS NOT NULL AND {c}_p1 IS NOT NULL "
            f"THEN {c}_v0 + ({c}_v1 - {c}_v0) * (pos - {c}_p0) / ({c}_p1 - {c}_p0) "
            f"WHEN {c}_p0 IS NOT NULL THEN {c}_v0 ELSE {c}_v1 END")


def _neighbours(c: str) -> str:
    return (f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS {c}_p0, "
            f"last_value({c} IGNORE NULLS) OVER wp AS {c}_v0, "
            f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS {c}_p1, "
            f"first_value({c} IGNORE NULLS) OVER wf AS {c}_v1")


# Distinct observations, cleaned, placed in their tracks, filled, and given next-step changes.
LABELLED_CTE = f"""
d AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at) AS k FROM track_points)
  WHERE k = 1
), c AS (
  SELECT obs_id, sid, time,
    CASE WHEN NOT isnan(lat) AND lat >= -90 AND lat <= 90 THEN lat END AS lat,
    CASE WHEN NOT isnan(lon) AND lon >= -180 AND lon <= 180 THEN lon END AS lon,
    CASE WHEN NOT isnan(wind) THEN wind END AS wind,
    CASE WHEN NOT isnan(pres) THEN pres END AS pres,
    CASE WHEN NOT isnan(dist2land) THEN dist2land END AS dist2land,
    CASE WHEN trim(basin) IS NULL OR trim(basin) = '' THEN 'UNK' ELSE trim(basin) END AS basin
  FROM d
), p AS (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY time ASC NULLS LAST, obs_id) - 1 AS pos,
         count(*) OVER (PARTITION BY sid) AS n_rows
  FROM c
), f AS (
  SELECT obs_id, sid, time, basin, pos, n_rows,
    {", ".join(f"{c} AS raw_{c}" for c in READINGS)},
    {", ".join(f"{_fill(c)} AS {c}" for c in READINGS)}
  FROM (
    SELECT *, {", ".join(_neighbours(c) for c in READINGS)}
    FROM p
    WINDOW wp AS (PARTITION BY sid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wf AS (PARTITION BY sid ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
), l AS (
  SELECT *,
    lead(lat) OVER (PARTITION BY sid ORDER BY pos) - lat AS delta_lat,
    lead(lon) OVER (PARTITION BY sid ORDER BY pos) - lon AS delta_lon
  FROM f
), lab AS (
  SELECT * FROM l WHERE delta_lat IS NOT NULL AND delta_lon IS NOT NULL
)"""

INTERPOLATE_TRACKS_SQL = f"""WITH {LABELLED_CTE}
SELECT obs_id, sid, pos, lat, lon, wind, pres, dist2land FROM f"""

NEXT_STEP_DELTAS_SQL = f"""WITH {LABELLED_CTE}
SELECT obs_id, sid, pos, delta_lat, delta_lon FROM lab"""

TRACK_INDEX_SQL = f"""WITH {LABELLED_CTE}
SELECT sid, row_number() OVER (ORDER BY sid) - 1 AS track_idx FROM (SELECT DISTINCT sid FROM lab)"""

SPLIT_BY_TRACK_SQL = f"""WITH {LABELLED_CTE}, s AS (
  SELECT sid, row_number() OVER (ORDER BY md5('1337:' || sid), sid) - 1 AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT sid FROM lab)
)
SELECT sid, CASE WHEN r < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
                 WHEN r < floor(n * CAST(0.7 AS DOUBLE)) + floor(n * CAST(0.15 AS DOUBLE)) THEN 'val'
                 ELSE 'test' END AS split
FROM s"""

_MEDIANS = ", ".join(
    f"coalesce(median(CASE WHEN isfinite(raw_{c}) THEN raw_{c} END), 0) AS m_{c}" for c in READINGS)

FIT_MEDIANS_SQL = f"""WITH {LABELLED_CTE}, m AS (SELECT {_MEDIANS} FROM lab)
{" UNION ALL ".join(f"SELECT '{c}' AS name, CAST(m_{c} AS DOUBLE) AS median FROM m" for c in READINGS)}"""

_RANGES = ", ".join(
    f"min(CASE WHEN isfinite(coalesce({c}, m_{c})) THEN coalesce({c}, m_{c}) END) AS lo_{c}, "
    f"max(CASE WHEN isfinite(coalesce({c}, m_{c})) THEN coalesce({c}, m_{c}) END) AS hi_{c}"
    for c in READINGS)

FIT_FEATURE_RANGES_SQL = f"""WITH {LABELLED_CTE}, m AS (SELECT {_MEDIANS} FROM lab),
r AS (SELECT {_RANGES} FROM lab CROSS JOIN m)
{" UNION ALL ".join(
    f"SELECT '{c}' AS name, lo_{c} AS lo, hi_{c} AS hi, "
    f"CASE WHEN hi_{c} - lo_{c} = 0 THEN 1.0 ELSE hi_{c} - lo_{c} END AS span FROM r"
    for c in READINGS)}"""

FIT_VOCABULARY_SQL = f"""WITH {LABELLED_CTE}
SELECT basin, CAST(row_number() OVER (ORDER BY basin) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT basin FROM lab)"""

FIT_TARGET_RANGES_SQL = f"""WITH {LABELLED_CTE}, r AS (
  SELECT min(CASE WHEN isfinite(delta_lat) THEN delta_lat END) AS lo_a,
         max(CASE WHEN isfinite(delta_lat) THEN delta_lat END) AS hi_a,
         min(CASE WHEN isfinite(delta_lon) THEN delta_lon END) AS lo_b,
         max(CASE WHEN isfinite(delta_lon) THEN delta_lon END) AS hi_b
  FROM lab)
SELECT 'delta_lat' AS name, lo_a AS lo, hi_a AS hi,
       CASE WHEN hi_a - lo_a = 0 THEN 1.0 ELSE hi_a - lo_a END AS span FROM r
UNION ALL
SELECT 'delta_lon', lo_b, hi_b, CASE WHEN hi_b - lo_b = 0 THEN 1.0 ELSE hi_b - lo_b END FROM r"""

# One row of saved statistics: median, lo and span per reading and target.
STATS_CTE = "st AS (SELECT " + ", ".join(
    [f"max(CASE WHEN role = 'x' AND name = '{c}' THEN median END) AS med_{c}, "
     f"max(CASE WHEN role = 'x' AND name = '{c}' THEN lo END) AS lo_{c}, "
     f"max(CASE WHEN role = 'x' AND name = '{c}' THEN CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END END) AS sp_{c}"
     for c in READINGS]
    + [f"max(CASE WHEN role = 'y' AND name = '{t}' THEN lo END) AS lo_{t}, "
       f"max(CASE WHEN role = 'y' AND name = '{t}' THEN CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END END) AS sp_{t}"
       for t in ("delta_lat", "delta_lon")]) + " FROM scaler_stats)"

IMPUTE_MEDIAN_SQL = f"""WITH {LABELLED_CTE}, {STATS_CTE}
SELECT obs_id, sid, pos,
  {", ".join(f"coalesce({c}, med_{c}, 0.0) AS {c}" for c in READINGS)}
FROM lab CROSS JOIN st"""

_IMPUTED = ", ".join(f"coalesce({c}, med_{c}, 0.0) AS {c}" for c in READINGS)
_FEATURE = ("list_transform(m.feature_names, lambda nm: CASE "
            + " ".join(f"WHEN nm = 'num__{c}' THEN ({c} - lo_{c}) / sp_{c}" for c in READINGS)
            + " WHEN nm = 'cat__basin_' || basin THEN 1.0 ELSE 0.0 END)")

ENCODED_CTE = f"""imp AS (
  SELECT obs_id, sid, pos, basin, n_rows, delta_lat, delta_lon, {_IMPUTED},
    st.* EXCLUDE ({", ".join(f"med_{c}" for c in READINGS)})
  FROM lab CROSS JOIN st
), enc AS (
  SELECT obs_id, sid, pos, n_rows, lat, lon, {_FEATURE} AS features,
    (delta_lat - lo_delta_lat) / sp_delta_lat AS y_lat,
    (delta_lon - lo_delta_lon) / sp_delta_lon AS y_lon
  FROM imp CROSS JOIN store_meta m
)"""

ENCODE_FEATURES_SQL = f"""WITH {LABELLED_CTE}, {STATS_CTE}, {ENCODED_CTE}
SELECT obs_id, sid, pos, features FROM enc"""

SCALE_TARGETS_SQL = f"""WITH {LABELLED_CTE}, {STATS_CTE}, {ENCODED_CTE}
SELECT obs_id, sid, pos, y_lat, y_lon FROM enc"""

SLIDING_WINDOWS_SQL = f"""WITH {LABELLED_CTE}, {STATS_CTE}, {ENCODED_CTE}, w AS (
  SELECT sid, pos, n_rows, lat AS last_lat, lon AS last_lon,
    CAST(list(features) OVER (PARTITION BY sid ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
         AS FLOAT[][]) AS x,
    CAST([y_lat, y_lon] AS FLOAT[]) AS y
  FROM enc
)
SELECT sid, pos, x, y, last_lat, last_lon FROM w
WHERE pos >= 9 AND pos <= n_rows - 3
  AND list_bool_and(list_transform(flatten(x), lambda v: coalesce(isfinite(v), false)))
  AND list_bool_and(list_transform(y, lambda v: coalesce(isfinite(v), false)))
  AND coalesce(isfinite(last_lat), false) AND coalesce(isfinite(last_lon), false)"""

FILL_BASIN_CATEGORY_SQL = """SELECT obs_id,
  CASE WHEN trim(basin) IS NULL OR trim(basin) = '' THEN 'UNK' ELSE trim(basin) END AS basin
FROM track_points"""

NULL_OUT_OF_RANGE_SQL = """SELECT obs_id, sid, time,
  CASE WHEN NOT isnan(lat) AND lat >= -90 AND lat <= 90 THEN lat END AS lat,
  CASE WHEN NOT isnan(lon) AND lon >= -180 AND lon <= 180 THEN lon END AS lon,
  CASE WHEN NOT isnan(wind) THEN wind END AS wind,
  CASE WHEN NOT isnan(pres) THEN pres END AS pres,
  CASE WHEN NOT isnan(dist2land) THEN dist2land END AS dist2land
FROM track_points"""
