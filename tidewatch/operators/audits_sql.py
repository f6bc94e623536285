"""Reference SQL (DuckDB dialect) for the audits, traffic statistics, track structure and area checks."""

from __future__ import annotations

from tidewatch.operators.proximity_sql import PAIRS_CTES
from tidewatch.operators.tracks_sql import CLEAN_CTES, TYPED_CTES, hav

MMSI_VALIDITY_AUDIT = "WITH" + TYPED_CTES + r""",
c AS (
  SELECT r.mmsi AS raw, t.mmsi AS id,
    CASE WHEN r.mmsi IS NULL OR regexp_matches(r.mmsi, '^\s*$') THEN 'missing'
         WHEN t.mmsi IS NULL THEN 'unreadable'
         WHEN t.mmsi NOT BETWEEN 100000000 AND 999999999 THEN 'not_nine_digits'
         WHEN floor(t.mmsi / 100000000) BETWEEN 2 AND 7 THEN 'ship'
         ELSE 'other_station' END AS category
  FROM ais_reports r JOIN typed t ON r.line_id = t.line_id
)
SELECT category, count(*) AS lines, count(DISTINCT id) AS ids FROM c GROUP BY category"""

TIMESTAMP_FORMAT_AUDIT = "WITH" + TYPED_CTES + """
SELECT r.source_file,
  CASE WHEN r.timestamp_text IS NULL OR trim(r.timestamp_text) = '' THEN 'missing'
       WHEN t.timestamp IS NULL THEN 'unreadable'
       WHEN l.lay = 1 THEN 'day_first' WHEN l.lay = 2 THEN 'year_first' ELSE 'iso' END AS format,
  count(*) AS lines
FROM ais_reports r JOIN typed t ON r.line_id = t.line_id JOIN lay l ON l.line_id = r.line_id
GROUP BY 1, 2"""

LATE_REPORT_AUDIT = "WITH" + TYPED_CTES + """,
d AS (SELECT source_file, timestamp AS ts, epoch_us(received_at) - epoch_us(timestamp) AS delay FROM typed)
SELECT source_file, count(*) AS lines, count(ts) AS timed,
  count(*) FILTER (WHERE delay > 3600000000) AS late,
  CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_s,
  min(ts) FILTER (WHERE delay > 3600000000) AS earliest_late_ts
FROM d GROUP BY source_file"""

DUPLICATE_REPORT_AUDIT = "WITH" + TYPED_CTES + f""",
ok AS (SELECT * FROM typed WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL
       AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
g AS (SELECT mmsi, timestamp, count(*) AS n_lines FROM ok GROUP BY 1, 2 HAVING count(*) >= 2),
pos AS (SELECT DISTINCT ok.mmsi, ok.timestamp, latitude, longitude FROM ok JOIN g USING (mmsi, timestamp)),
spread AS (
  SELECT a.mmsi, a.timestamp, max({hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}) * 1000 AS s
  FROM pos a JOIN pos b USING (mmsi, timestamp) GROUP BY 1, 2
)
SELECT g.mmsi, g.timestamp, g.n_lines,
  (SELECT count(*) FROM pos p WHERE p.mmsi = g.mmsi AND p.timestamp = g.timestamp) AS n_positions,
  spread.s AS max_spread_m
FROM g JOIN spread USING (mmsi, timestamp)"""

QUARANTINE_BAD_REPORTS = "WITH" + TYPED_CTES + r""",
b AS (
  SELECT r.line_id, r.source_file, list_filter([
    CASE WHEN NOT regexp_matches(coalesce(r.timestamp_text, ''), '^\s*$') AND t.timestamp IS NULL THEN 'timestamp' END,
    CASE WHEN NOT regexp_matches(coalesce(r.mmsi, ''), '^\s*$') AND t.mmsi IS NULL THEN 'mmsi' END,
    CASE WHEN NOT regexp_matches(coalesce(r.latitude, ''), '^\s*$') AND t.latitude IS NULL THEN 'latitude' END,
    CASE WHEN NOT regexp_matches(coalesce(r.longitude, ''), '^\s*$') AND t.longitude IS NULL THEN 'longitude' END,
    CASE WHEN NOT regexp_matches(coalesce(r.sog, ''), '^\s*$') AND t.sog IS NULL THEN 'sog' END,
    CASE WHEN NOT regexp_matches(coalesce(r.cog, ''), '^\s*$') AND t.cog IS NULL THEN 'cog' END,
    CASE WHEN NOT regexp_matches(coalesce(r.heading, ''), '^\s*$') AND t.heading IS NULL THEN 'heading' END
  ], lambda x: x IS NOT NULL) AS bad_fields
  FROM ais_reports r JOIN typed t ON r.line_id = t.line_id
)
SELECT line_id, source_file, bad_fields FROM b WHERE len(bad_fields) > 0"""

INGEST_RECONCILIATION = """
WITH lines AS (SELECT source_file, count(*) AS lines FROM ais_reports GROUP BY 1),
log AS (
  SELECT source_file, count(*) AS attempts, arg_max(status, attempt) AS last_status,
    arg_max(rows_read, attempt) FILTER (WHERE status = 'committed') AS committed_rows
  FROM ingest_log GROUP BY 1
), j AS (
  SELECT coalesce(l.source_file, g.source_file) AS source_file, coalesce(l.lines, 0) AS lines,
    coalesce(g.attempts, 0) AS attempts, g.last_status, g.committed_rows
  FROM lines l FULL OUTER JOIN log g ON l.source_file = g.source_file
)
SELECT *, CASE WHEN attempts = 0 THEN 'missing' WHEN last_status <> 'committed' THEN 'incomplete'
               WHEN committed_rows IS DISTINCT FROM lines THEN 'mismatch' ELSE 'ok' END AS state
FROM j"""

AREA_CONFIG_VALIDATION = r"""
WITH a AS (
  SELECT *, radius_nm * 1.852 AS r,
    count(*) OVER (PARTITION BY lower(regexp_replace(area_name, '^\s+|\s+$', '', 'g'))) AS same_name
  FROM search_areas
), p AS (
  SELECT *, abs(centre_lat) + degrees(r / 6371.0088) >= 90 AS pole FROM a
), q AS (
  SELECT area_id, r AS radius_km, list_filter([
    CASE WHEN period_end <= period_start THEN 'bad_period' END,
    CASE WHEN radius_nm <= 0 THEN 'bad_radius' END,
    CASE WHEN pole THEN 'reaches_pole' END,
    CASE WHEN NOT pole AND abs(centre_lon) + degrees(asin(sin(r / 6371.0088) / cos(radians(centre_lat)))) > 180
         THEN 'crosses_antimeridian' END,
    CASE WHEN same_name > 1 THEN 'duplicate_name' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM p
)
SELECT area_id, radius_km, len(problems) = 0 AS valid, problems FROM q"""

REPORTING_GAPS = "WITH" + CLEAN_CTES + f""",
s AS (SELECT mmsi, timestamp, latitude, longitude,
        lag(timestamp) OVER w AS pts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude))
SELECT mmsi, pts AS gap_start, timestamp AS gap_end, CAST(epoch(timestamp) - epoch(pts) AS BIGINT) AS gap_seconds,
  plat AS start_latitude, plon AS start_longitude, latitude AS end_latitude, longitude AS end_longitude,
  {hav('plat', 'plon', 'latitude', 'longitude')} AS gap_km
FROM s WHERE pts IS NOT NULL AND epoch(timestamp) - epoch(pts) > 1800"""

VOYAGE_SEGMENTS = "WITH" + CLEAN_CTES + f""",
s AS (SELECT mmsi, timestamp, latitude, longitude, sog, vessel_name,
        lag(timestamp) OVER w AS pts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude)),
f AS (SELECT *, pts IS NULL OR epoch(timestamp) - epoch(pts) > 1800 AS new_seg FROM s),
n AS (SELECT *, sum(CAST(new_seg AS INT)) OVER (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude
                                                ROWS UNBOUNDED PRECEDING) AS segment_no FROM f)
SELECT mmsi, CAST(segment_no AS INT) AS segment_no, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
  count(*) AS n_points,
  coalesce(sum(CASE WHEN NOT new_seg THEN {hav('plat', 'plon', 'latitude', 'longitude')} END), 0.0) AS distance_km,
  CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS duration_s, max(sog) AS max_sog,
  arg_max(vessel_name, timestamp) FILTER (WHERE vessel_name IS NOT NULL AND vessel_name <> '') AS vessel_name
FROM n GROUP BY mmsi, segment_no"""

TRAFFIC_DENSITY_GRID = "WITH" + CLEAN_CTES + """
SELECT floor(latitude * 10) / 10 AS cell_lat, floor(longitude * 10) / 10 AS cell_lon,
  date_trunc('hour', timestamp) AS hour, count(*) AS points, count(DISTINCT mmsi) AS vessels, avg(sog) AS avg_sog
FROM clean GROUP BY 1, 2, 3"""

HOURLY_AREA_TRAFFIC = "WITH" + CLEAN_CTES + """,
hours AS (SELECT unnest(generate_series(TIMESTAMP '2021-12-01 00:00:00', TIMESTAMP '2021-12-31 23:00:00',
                                        INTERVAL 1 HOUR)) AS hour),
a AS (SELECT date_trunc('hour', timestamp) AS hour, count(*) AS reports, count(DISTINCT mmsi) AS vessels FROM area GROUP BY 1),
m AS (SELECT date_trunc('hour', timestamp) AS hour, count(*) AS moving_points, count(DISTINCT mmsi) AS moving_vessels
      FROM clean GROUP BY 1)
SELECT h.hour, coalesce(reports, 0) AS reports, coalesce(vessels, 0) AS vessels,
  coalesce(moving_points, 0) AS moving_points, coalesce(moving_vessels, 0) AS moving_vessels
FROM hours h LEFT JOIN a USING (hour) LEFT JOIN m USING (hour)"""

VESSEL_IDENTITY_CHANGES = "WITH" + TYPED_CTES + """,
n AS (SELECT *, upper(trim(vessel_name)) AS nm FROM typed
      WHERE timestamp >= TIMESTAMP '2021-12-01 00:00:00' AND timestamp < TIMESTAMP '2022-01-01 00:00:00'
        AND mmsi IS NOT NULL AND vessel_name IS NOT NULL AND upper(trim(vessel_name)) <> '')
SELECT mmsi, list_sort(list_distinct(list(nm))) AS names, count(DISTINCT vessel_name) AS raw_variants,
  arg_min(nm, (timestamp, line_id)) AS first_name, arg_max(nm, (timestamp, -line_id)) AS last_name,
  count(*) AS n_reports
FROM n GROUP BY mmsi HAVING count(DISTINCT nm) >= 2"""

VESSEL_STATIC_PROFILE = "WITH" + TYPED_CTES + """,
t AS (SELECT * FROM typed WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL),
names AS (SELECT mmsi, upper(trim(vessel_name)) AS v, count(*) AS n, max(timestamp) AS last FROM t
          WHERE upper(trim(vessel_name)) <> '' GROUP BY 1, 2),
types AS (SELECT mmsi, trim(ship_type) AS v, count(*) AS n, max(timestamp) AS last FROM t
          WHERE trim(ship_type) <> '' GROUP BY 1, 2),
classes AS (SELECT mmsi, trim(mobile_type) AS v, count(*) AS n, max(timestamp) AS last FROM t
            WHERE trim(mobile_type) <> '' GROUP BY 1, 2),
bn AS (SELECT mmsi, arg_min(v, (-n, -epoch_us(last), v)) AS v FROM names GROUP BY 1),
bt AS (SELECT mmsi, arg_min(v, (-n, -epoch_us(last), v)) AS v FROM types GROUP BY 1),
bc AS (SELECT mmsi, arg_min(v, (-n, -epoch_us(last), v)) AS v FROM classes GROUP BY 1),
base AS (SELECT mmsi, count(*) AS reports,
           count(DISTINCT CASE WHEN upper(trim(vessel_name)) <> '' THEN upper(trim(vessel_name)) END) AS n_names,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM t GROUP BY 1)
SELECT base.mmsi, reports, bn.v AS name, n_names, bt.v AS ship_type, bc.v AS mobile_type, first_seen, last_seen
FROM base LEFT JOIN bn USING (mmsi) LEFT JOIN bt USING (mmsi) LEFT JOIN bc USING (mmsi)"""

SPEED_PROFILE_BY_SHIP_TYPE = "WITH" + CLEAN_CTES + """,
types AS (SELECT mmsi, trim(ship_type) AS v, count(*) AS n, max(timestamp) AS last FROM typed
          WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL AND trim(ship_type) <> '' GROUP BY 1, 2),
profile AS (SELECT mmsi, arg_min(v, (-n, -epoch_us(last), v)) AS ship_type FROM types GROUP BY 1),
s AS (SELECT c.mmsi, c.sog, coalesce(p.ship_type, 'Unknown') AS ship_type FROM clean c LEFT JOIN profile p USING (mmsi)
      WHERE c.sog IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ship_type ORDER BY sog) AS rn, count(*) OVER (PARTITION BY ship_type) AS n
      FROM s)
SELECT ship_type, count(*) AS n, count(DISTINCT mmsi) AS vessels, avg(sog) AS mean_sog,
  max(sog) FILTER (WHERE rn = (n + 1) // 2) AS p50_sog,
  max(sog) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_sog, max(sog) AS max_sog
FROM r GROUP BY ship_type"""

ENCOUNTER_EPISODES = "WITH" + PAIRS_CTES + """,
o AS (SELECT *, lag(event_timestamp) OVER w AS prev_ev FROM pairs
      WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp, ts_a, ts_b)),
f AS (SELECT *, prev_ev IS NULL OR epoch(event_timestamp) - epoch(prev_ev) > 600 AS new_ep FROM o),
e AS (SELECT *, sum(CAST(new_ep AS INT)) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp, ts_a, ts_b
                                               ROWS UNBOUNDED PRECEDING) AS episode_no FROM f)
SELECT mmsi_a, mmsi_b, CAST(episode_no AS INT) AS episode_no, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
  count(*) AS n_pairs, min(separation_m) AS min_separation_m,
  arg_min(event_latitude, (separation_m, time_gap_seconds, event_timestamp, ts_a, ts_b)) AS closest_latitude,
  arg_min(event_longitude, (separation_m, time_gap_seconds, event_timestamp, ts_a, ts_b)) AS closest_longitude
FROM e GROUP BY mmsi_a, mmsi_b, episode_no"""

CLEANING_REJECTIONS = "WITH" + CLEAN_CTES + f""",
one AS (
  SELECT line_id, mmsi, timestamp, list_filter([
    CASE WHEN timestamp IS NULL THEN 'no_time' END,
    CASE WHEN timestamp IS NOT NULL AND NOT (timestamp >= TIMESTAMP '2021-12-01 00:00:00'
         AND timestamp < TIMESTAMP '2022-01-01 00:00:00') THEN 'outside_period' END,
    CASE WHEN mmsi IS NULL THEN 'no_mmsi' END,
    CASE WHEN NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
         AND NOT isnan(latitude) AND NOT isnan(longitude), false) THEN 'bad_coordinates' END,
    CASE WHEN coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
         AND NOT isnan(latitude) AND NOT isnan(longitude), false)
         AND {hav('latitude', 'longitude', '55.225', '14.245')} > {50 * 1.852} THEN 'outside_area' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM typed
), dups AS (
  SELECT line_id, mmsi, timestamp, ['duplicate'] AS reasons FROM area
  QUALIFY row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude ORDER BY line_id) > 1
), noise AS (
  SELECT line_id, mmsi, timestamp, list_filter([
    CASE WHEN lower(coalesce(nav_status, '')) LIKE '%anchor%' OR lower(coalesce(nav_status, '')) LIKE '%moored%'
           OR lower(coalesce(nav_status, '')) LIKE '%aground%' OR lower(coalesce(nav_status, '')) LIKE '%not defined%'
         THEN 'stationary_status' END,
    CASE WHEN NOT coalesce(sog IS NULL OR sog BETWEEN 0 AND 75, false) THEN 'bad_reported_speed' END,
    CASE WHEN NOT coalesce(prev_ts IS NULL OR (dt_prev > 0 AND (implied_sog IS NULL OR implied_sog <= 75)), false)
         THEN 'gps_jump' END,
    CASE WHEN NOT coalesce(sog >= 0.6 OR (step_km >= 0.04 AND dt_prev <= 1800), false) THEN 'not_moving' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM kin2
)
SELECT * FROM one WHERE len(reasons) > 0
UNION ALL SELECT * FROM dups
UNION ALL SELECT * FROM noise WHERE len(reasons) > 0"""

VESSEL_DAILY_SUMMARY = "WITH" + CLEAN_CTES + f""",
raw AS (SELECT mmsi, CAST(timestamp AS DATE) AS day, count(*) AS raw_reports FROM area GROUP BY 1, 2),
s AS (SELECT mmsi, CAST(timestamp AS DATE) AS day, sog, latitude, longitude,
        lag(timestamp) OVER w AS pts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude)),
m AS (SELECT mmsi, day, count(*) AS clean_points,
        coalesce(sum(CASE WHEN pts IS NOT NULL AND CAST(pts AS DATE) = day
                          THEN {hav('plat', 'plon', 'latitude', 'longitude')} END), 0.0) AS distance_km,
        avg(sog) AS avg_sog, max(sog) AS max_sog
      FROM s GROUP BY 1, 2)
SELECT raw.mmsi, raw.day, raw_reports, coalesce(clean_points, 0) AS clean_points,
  coalesce(distance_km, 0.0) AS distance_km, avg_sog, max_sog
FROM raw LEFT JOIN m USING (mmsi, day)"""

ENCOUNTER_TYPE_MATRIX = "WITH" + PAIRS_CTES + """,
types AS (SELECT mmsi, trim(ship_type) AS v, count(*) AS n, max(timestamp) AS last FROM typed
          WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL AND trim(ship_type) <> '' GROUP BY 1, 2),
profile AS (SELECT mmsi, arg_min(v, (-n, -epoch_us(last), v)) AS ship_type FROM types GROUP BY 1),
vp AS (SELECT mmsi_a, mmsi_b, count(*) AS n_pairs, min(separation_m) AS m FROM pairs GROUP BY 1, 2),
t AS (SELECT vp.*, coalesce(pa.ship_type, 'Unknown') AS ta, coalesce(pb.ship_type, 'Unknown') AS tb
      FROM vp LEFT JOIN profile pa ON pa.mmsi = vp.mmsi_a LEFT JOIN profile pb ON pb.mmsi = vp.mmsi_b)
SELECT least(ta, tb) AS type_1, greatest(ta, tb) AS type_2, count(*) AS vessel_pairs,
  sum(n_pairs) AS report_pairs, min(m) AS min_separation_m
FROM t GROUP BY 1, 2"""


ENCOUNTER_TIME_SERIES = f"""WITH episodes AS ({ENCOUNTER_EPISODES}),
days AS (
  SELECT mmsi_a, mmsi_b, CAST(start_ts AS DATE) AS day, count(*) AS encounters, CAST(sum(n_pairs) AS BIGINT) AS report_pairs,
    min(min_separation_m) AS min_separation_m, min(start_ts) AS first_start
  FROM episodes GROUP BY mmsi_a, mmsi_b, CAST(start_ts AS DATE)
)
SELECT *, row_number() OVER w AS meeting_day_no, day - lag(day) OVER w AS days_since_previous
FROM days WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY day)"""

UNIDENTIFIED_REPORT_RECOVERY = "WITH" + TYPED_CTES + r""",
lines AS (
  SELECT t.*, r.source_file, r.mmsi AS mmsi_text, nullif(nullif(upper(regexp_replace(r.callsign, '^\s+|\s+$', '', 'g')), ''), 'UNKNOWN') AS sign,
    coalesce(t.mmsi BETWEEN 200000000 AND 799999999, false) AS ship
  FROM typed t JOIN ais_reports r USING (line_id)
), owners AS (
  SELECT sign, min(mmsi) AS recovered_mmsi FROM lines WHERE ship AND sign IS NOT NULL GROUP BY sign HAVING count(DISTINCT mmsi) = 1
)
SELECT l.line_id, l.source_file, l.mmsi_text, o.recovered_mmsi,
  coalesce(o.recovered_mmsi IS NOT NULL AND l.timestamp IS NOT NULL AND l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180
    AND NOT EXISTS (SELECT 1 FROM lines s WHERE s.ship AND s.mmsi = o.recovered_mmsi AND s.timestamp = l.timestamp
                    AND s.latitude = l.latitude AND s.longitude = l.longitude), false) AS adds_position
FROM lines l LEFT JOIN owners o ON l.sign = o.sign WHERE NOT l.ship"""
