"""Reference SQL of the feed monitoring jobs."""

TRACK_SPEED_PROFILE_SQL = """
WITH valid AS (
  SELECT sid, time, obs_id, received_at, lat, lon FROM track_points
  WHERE time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), latest AS (
  SELECT DISTINCT ON (sid, time) * FROM valid ORDER BY sid, time, received_at DESC, obs_id DESC
), step AS (
  SELECT *, lag(time) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM latest WINDOW w AS (PARTITION BY sid ORDER BY time)
), speed AS (
  SELECT sid, time, 2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
    + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))))
    / ((epoch_us(time) - epoch_us(t0)) / 3.6e9) AS kmh
  FROM step WHERE t0 IS NOT NULL
), stats AS (
  SELECT sid, count(*) AS steps, min(kmh) AS min_kmh, median(kmh) AS median_kmh, max(kmh) AS max_kmh FROM speed GROUP BY sid
), fastest AS (
  SELECT speed.sid, min(time) AS fastest_at FROM speed JOIN stats USING (sid) WHERE kmh = max_kmh GROUP BY speed.sid
)
SELECT sid, coalesce(steps, 0) AS steps, min_kmh, median_kmh, max_kmh, fastest_at
FROM (SELECT DISTINCT sid FROM track_points) LEFT JOIN stats USING (sid) LEFT JOIN fastest USING (sid)
"""

FEED_DRIFT_REPORT_SQL = """
WITH p AS (
  SELECT DISTINCT ON (obs_id) CAST(date_trunc('month', time) AS DATE) AS month,
    CASE WHEN lat BETWEEN -90 AND 90 THEN lat END AS lat, CASE WHEN lon BETWEEN -180 AND 180 THEN lon END AS lon,
    CASE WHEN NOT isnan(wind) THEN wind END AS wind, CASE WHEN NOT isnan(pres) THEN pres END AS pres,
    CASE WHEN NOT isnan(dist2land) THEN dist2land END AS dist2land, nullif(trim(basin), '') AS basin
  FROM track_points
), long AS (
  SELECT month, 'lat' AS name, lat AS v FROM p UNION ALL SELECT month, 'lon', lon FROM p
  UNION ALL SELECT month, 'wind', wind FROM p UNION ALL SELECT month, 'pres', pres FROM p
  UNION ALL SELECT month, 'dist2land', dist2land FROM p
), s AS (SELECT name, median, lo, hi FROM scaler_stats WHERE role = 'x')
SELECT month, name, count(*) AS rows, count(*) - count(v) AS missing, count(*) FILTER (v < lo OR v > hi) AS outside,
  (median(v) FILTER (isfinite(v)) - any_value(s.median)) / any_value(CASE WHEN hi = lo THEN 1 ELSE hi - lo END) AS shift
FROM long LEFT JOIN s USING (name) GROUP BY month, name
UNION ALL
SELECT month, 'basin', count(*), count(*) - count(basin),
  count(*) FILTER (NOT list_contains((SELECT basin_categories FROM store_meta), coalesce(basin, 'UNK'))), NULL
FROM p GROUP BY month
"""
