"""Reference SQL (DuckDB dialect) for typing, area extraction and track cleaning.

Written independently of the Spark code: whole-vessel windows instead of
time chunks, and plain SQL casts and date functions. Tests run it over the
same tables (registered as views under their names) and compare.
"""

from __future__ import annotations

RADIUS_KM = 50 * 1.852
CENTRE = (55.225, 14.245)
PERIOD = ("TIMESTAMP '2021-12-01 00:00:00'", "TIMESTAMP '2022-01-01 00:00:00'")


def hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine km between two points (R = 6371.0088), the term under the root clamped to 1."""
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * 6371.0088 * asin(sqrt(CASE WHEN {a} > 1 AND NOT isnan({a}) THEN 1.0 ELSE {a} END)))"


def _double(col: str) -> str:
    return (
        f"CASE WHEN (regexp_matches({col}, '^[0-9+.eE \\t\\r\\n-]*$') OR upper(trim({col})) = 'NAN')"
        f" THEN try_cast(trim({col}) AS DOUBLE) END"
    )


# Raw lines typed: layout code, fixed-position fields, then the timestamp and the numbers.
TYPED_CTES = r"""
lay AS (
  SELECT *,
    CASE WHEN regexp_matches(timestamp_text, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$') THEN 1
         WHEN regexp_matches(timestamp_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN 2
         WHEN regexp_matches(timestamp_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN 3
    END AS lay
  FROM ais_reports
), fields AS (
  SELECT *,
    CAST(CASE lay WHEN 1 THEN substr(timestamp_text, 7, 4) ELSE substr(timestamp_text, 1, 4) END AS INT) AS f_y,
    CAST(CASE lay WHEN 1 THEN substr(timestamp_text, 4, 2) ELSE substr(timestamp_text, 6, 2) END AS INT) AS f_mo,
    CAST(CASE lay WHEN 1 THEN substr(timestamp_text, 1, 2) ELSE substr(timestamp_text, 9, 2) END AS INT) AS f_d,
    CAST(substr(timestamp_text, 12, 2) AS INT) AS f_h,
    CAST(substr(timestamp_text, 15, 2) AS INT) AS f_mi,
    CAST(substr(timestamp_text, 18, 2) AS INT) AS f_s,
    CASE WHEN lay = 3 THEN regexp_extract(substr(timestamp_text, 20), '(Z|[+-]\d{2}(:?\d{2})?)$', 1) ELSE '' END AS f_zone,
    CASE WHEN lay = 3 THEN regexp_extract(substr(timestamp_text, 20), '^\.(\d{1,6})', 1) ELSE '' END AS f_frac
  FROM lay WHERE lay IS NOT NULL
), stamped AS (
  SELECT line_id,
    try(make_timestamp(f_y, f_mo, f_d, f_h, f_mi, CAST(f_s AS DOUBLE)))
      + to_microseconds(CASE WHEN f_frac = '' THEN 0 ELSE CAST(rpad(f_frac, 6, '0') AS BIGINT) END)
      - to_seconds(CASE WHEN f_zone IN ('', 'Z') THEN 0
                        ELSE (CASE WHEN f_zone LIKE '-%' THEN -1 ELSE 1 END)
                             * (CAST(substr(regexp_replace(f_zone, '[^0-9]', '', 'g'), 1, 2) AS INT) * 3600
                                + coalesce(TRY_CAST(substr(regexp_replace(f_zone, '[^0-9]', '', 'g'), 3, 2) AS INT), 0) * 60)
                   END) AS ts
  FROM fields WHERE f_h < 24 AND f_mi < 60 AND f_s < 60
), typed AS (
  SELECT r.line_id, r.source_file, timezone('UTC', r.received_at) AS received_at, r.mobile_type,
    s.ts AS timestamp,
    CASE WHEN regexp_matches(r.mmsi, '^\s*[+-]?\d+\s*$') THEN try_cast(trim(r.mmsi) AS BIGINT) END AS mmsi,
    """ + _double("r.latitude") + """ AS latitude,
    """ + _double("r.longitude") + """ AS longitude,
    r.nav_status,
    """ + _double("r.sog") + """ AS sog,
    """ + _double("r.cog") + """ AS cog,
    """ + _double("r.heading") + """ AS heading,
    r.vessel_name, r.ship_type
  FROM ais_reports r LEFT JOIN stamped s ON r.line_id = s.line_id
)"""

POSITION_COLS = "line_id, timestamp, mmsi, latitude, longitude, nav_status, sog, cog, heading, vessel_name, ship_type"

AREA_CTES = TYPED_CTES + f""",
area AS (
  SELECT {POSITION_COLS}, {hav('latitude', 'longitude', str(CENTRE[0]), str(CENTRE[1]))} AS distance_to_center_km
  FROM typed
  WHERE timestamp >= {PERIOD[0]} AND timestamp < {PERIOD[1]} AND mmsi IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND {hav('latitude', 'longitude', str(CENTRE[0]), str(CENTRE[1]))} <= {RADIUS_KM}
)"""

KINEMATICS_CTES = AREA_CTES + f""",
dedup AS (
  SELECT * FROM area
  QUALIFY row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude ORDER BY line_id) = 1
), neigh AS (
  SELECT *,
    lag(timestamp) OVER w AS prev_ts, lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon,
    lead(timestamp) OVER w AS next_ts
  FROM dedup WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude)
), kin AS (
  SELECT *,
    CAST(epoch(timestamp) - epoch(prev_ts) AS BIGINT) AS dt_prev,
    CASE WHEN prev_lat IS NOT NULL THEN {hav('latitude', 'longitude', 'prev_lat', 'prev_lon')} END AS step_km
  FROM neigh
), kin2 AS (
  SELECT *, CASE WHEN dt_prev > 0 THEN step_km / (dt_prev / 3600.0) / 1.852 END AS implied_sog FROM kin
)"""

CLEAN_CTES = KINEMATICS_CTES + """,
clean AS (
  SELECT * FROM kin2
  WHERE NOT (lower(coalesce(nav_status, '')) LIKE '%anchor%' OR lower(coalesce(nav_status, '')) LIKE '%moored%'
             OR lower(coalesce(nav_status, '')) LIKE '%aground%' OR lower(coalesce(nav_status, '')) LIKE '%not defined%')
    AND (sog IS NULL OR sog BETWEEN 0 AND 75)
    AND (prev_ts IS NULL OR (dt_prev > 0 AND (implied_sog IS NULL OR implied_sog <= 75)))
    AND (sog >= 0.6 OR (step_km >= 0.04 AND dt_prev <= 1800))
)"""

TYPED_POSITIONS = "WITH" + TYPED_CTES + f"\nSELECT {POSITION_COLS} FROM typed"

AREA_EXTRACT = "WITH" + AREA_CTES + "\nSELECT * FROM area"

DEDUPE_POSITIONS = "WITH" + TYPED_CTES + """
SELECT line_id, timestamp, mmsi, latitude, longitude, nav_status, sog, cog, heading, vessel_name, ship_type, copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY mmsi, timestamp, latitude, longitude) AS copies,
         row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude ORDER BY line_id) AS rn
  FROM typed WHERE timestamp IS NOT NULL AND mmsi IS NOT NULL
) WHERE rn = 1"""

TRACK_KINEMATICS = "WITH" + KINEMATICS_CTES + """
SELECT line_id, mmsi, timestamp, latitude, longitude, sog, nav_status, prev_ts, prev_lat, prev_lon, next_ts,
       dt_prev, step_km, implied_sog
FROM kin2"""

CLEAN_TRACKS = "WITH" + CLEAN_CTES + f"""
SELECT {POSITION_COLS}, distance_to_center_km, prev_ts, dt_prev, step_km, implied_sog FROM clean"""
