"""Reference SQL (DuckDB dialect) for the archive jobs, over views named after the tables."""

# Decimal text with an optional exponent, or an infinity; the same rule as the Spark parser.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INF = r"^[+-]?(inf|infinity)$"


def _num(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_matches({t}, '{_NUMBER}') OR regexp_matches(lower({t}), '{_INF}') "
            f"THEN CAST({t} AS DOUBLE) END")


PARSE_ARCHIVE_OBSERVATIONS_SQL = f"""SELECT SID AS sid,
  try_strptime(trim(ISO_TIME), '%Y-%m-%d %H:%M:%S') AS time,
  {_num('LAT')} AS lat, {_num('LON')} AS lon, {_num('WMO_WIND')} AS wind,
  {_num('WMO_PRES')} AS pres, {_num('DIST2LAND')} AS dist2land,
  CASE WHEN trim(BASIN) IS NULL OR trim(BASIN) = '' THEN 'UNK' ELSE trim(BASIN) END AS basin
FROM track_archive WHERE coalesce(trim(SID) <> '', false)"""

PREPARE_TRACKS_SQL = """SELECT SID AS sid, ISO_TIME AS time, LAT AS lat, LON AS lon, WMO_WIND AS wind,
  WMO_PRES AS pres, DIST2LAND AS dist2land,
  CASE WHEN trim(BASIN) IS NULL OR trim(BASIN) = '' THEN 'UNK' ELSE trim(BASIN) END AS basin
FROM track_archive WHERE coalesce(trim(SID) <> '', false)"""

ARCHIVE_REVISION_REPORT_SQL = """WITH k AS (
  SELECT * FROM track_archive
  WHERE coalesce(trim(SID) <> '', false) AND coalesce(trim(ISO_TIME) <> '', false)
), d AS (SELECT *, count(*) AS copies FROM k GROUP BY ALL)
SELECT SID AS sid, ISO_TIME AS iso_time, CAST(sum(copies) AS BIGINT) AS rows,
  CAST(count(*) AS BIGINT) AS distinct_rows,
  list_sort(list(DISTINCT WMO_WIND) FILTER (WHERE WMO_WIND IS NOT NULL)) AS winds
FROM d GROUP BY SID, ISO_TIME HAVING count(*) >= 2"""
