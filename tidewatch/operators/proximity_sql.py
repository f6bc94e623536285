"""Reference SQL (DuckDB dialect) for encounter pairs, candidates, support and the selected event.

The pairs come from a plain band join on time and distance with no grid,
so a pair the grid join misses shows up as a difference.
"""

from __future__ import annotations

from tidewatch.operators.tracks_sql import CLEAN_CTES, hav

PAIR_COLS = (
    "mmsi_a, name_a, mmsi_b, name_b, event_timestamp, event_latitude, event_longitude, ts_a, ts_b, "
    "time_gap_seconds, separation_m, lat_a, lon_a, lat_b, lon_b, sog_a, sog_b, cog_a, cog_b"
)
PAIR_ORDER = "separation_m, time_gap_seconds, event_timestamp, mmsi_a, mmsi_b, ts_a, ts_b"

PAIRS_CTES = CLEAN_CTES + f""",
pts AS (
  SELECT mmsi, vessel_name, timestamp, latitude, longitude, sog, cog, CAST(floor(epoch(timestamp)) AS BIGINT) AS ep
  FROM clean
), raw_pairs AS (
  SELECT a.mmsi AS mmsi_a, a.vessel_name AS name_a, b.mmsi AS mmsi_b, b.vessel_name AS name_b,
    least(a.timestamp, b.timestamp) AS event_timestamp,
    (a.latitude + b.latitude) / 2.0 AS event_latitude, (a.longitude + b.longitude) / 2.0 AS event_longitude,
    a.timestamp AS ts_a, b.timestamp AS ts_b, abs(a.ep - b.ep) AS time_gap_seconds,
    {hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} * 1000.0 AS separation_m,
    a.latitude AS lat_a, a.longitude AS lon_a, b.latitude AS lat_b, b.longitude AS lon_b,
    a.sog AS sog_a, b.sog AS sog_b, a.cog AS cog_a, b.cog AS cog_b
  FROM pts a JOIN pts b
    ON a.mmsi < b.mmsi AND b.ep BETWEEN a.ep - 45 AND a.ep + 45
), pairs AS (
  SELECT * FROM raw_pairs WHERE separation_m <= 80
)"""

CANDIDATE_CTES = PAIRS_CTES + f""",
candidates AS (
  SELECT CAST(row_number() OVER (ORDER BY {PAIR_ORDER}) AS INT) AS candidate_id, *
  FROM (SELECT * FROM pairs ORDER BY {PAIR_ORDER} LIMIT 100)
)"""

SUPPORT_CTES = CANDIDATE_CTES + """,
sides AS (
  SELECT candidate_id, event_timestamp, 'a' AS side, mmsi_a AS mmsi FROM candidates
  UNION ALL SELECT candidate_id, event_timestamp, 'b', mmsi_b FROM candidates
), side_stats AS (
  SELECT s.candidate_id, s.side, s.mmsi,
    count(c.timestamp) AS n_points,
    count(*) FILTER (WHERE c.timestamp < s.event_timestamp) AS n_before,
    count(*) FILTER (WHERE c.timestamp > s.event_timestamp) AS n_after,
    avg(c.sog) AS avg_sog_window
  FROM sides s LEFT JOIN clean c
    ON c.mmsi = s.mmsi AND c.timestamp BETWEEN s.event_timestamp - INTERVAL 600 SECOND AND s.event_timestamp + INTERVAL 600 SECOND
  GROUP BY s.candidate_id, s.side, s.mmsi
), support AS (
  SELECT *, bool_and(n_points >= 4 AND n_before >= 1 AND n_after >= 1) OVER (PARTITION BY candidate_id) AS supported
  FROM side_stats
), event AS (
  SELECT c.*,
    a.n_points AS points_a, a.n_before AS before_a, a.n_after AS after_a, a.avg_sog_window AS avg_sog_a,
    b.n_points AS points_b, b.n_before AS before_b, b.n_after AS after_b, b.avg_sog_window AS avg_sog_b
  FROM candidates c
  JOIN support a ON a.candidate_id = c.candidate_id AND a.side = 'a'
  JOIN support b ON b.candidate_id = c.candidate_id AND b.side = 'b'
  WHERE a.supported
  ORDER BY c.candidate_id LIMIT 1
)"""

ALL_ENCOUNTER_PAIRS = "WITH" + PAIRS_CTES + f"\nSELECT {PAIR_COLS} FROM pairs"

RANKED_CANDIDATES = "WITH" + CANDIDATE_CTES + f"\nSELECT candidate_id, {PAIR_COLS} FROM candidates"

CANDIDATE_SUPPORT = "WITH" + SUPPORT_CTES + """
SELECT candidate_id, side, mmsi, n_points, n_before, n_after, avg_sog_window, supported FROM support"""

CLOSEST_SUPPORTED_EVENT = "WITH" + SUPPORT_CTES + "\nSELECT * FROM event"

SELECTED_TRAJECTORY = "WITH" + SUPPORT_CTES + """
SELECT c.mmsi, c.vessel_name, c.timestamp, c.latitude, c.longitude, c.sog, c.cog
FROM clean c JOIN event e ON c.mmsi IN (e.mmsi_a, e.mmsi_b)
 AND c.timestamp BETWEEN e.event_timestamp - INTERVAL 600 SECOND AND e.event_timestamp + INTERVAL 600 SECOND"""

EVENT_SUMMARY = "WITH" + SUPPORT_CTES + """
SELECT mmsi_a, CASE WHEN name_a IS NULL OR name_a = '' THEN 'UNKNOWN' ELSE name_a END AS vessel_name_a,
  mmsi_b, CASE WHEN name_b IS NULL OR name_b = '' THEN 'UNKNOWN' ELSE name_b END AS vessel_name_b,
  strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp_utc,
  event_latitude AS latitude, event_longitude AS longitude, separation_m AS distance_meters, time_gap_seconds,
  points_a AS trajectory_points_a, points_b AS trajectory_points_b, before_a, after_a, before_b, after_b
FROM event"""

STAGE_COUNTS = "WITH" + CANDIDATE_CTES.replace(
    "\narea AS (", "\nmonth AS (SELECT * FROM typed WHERE timestamp >= TIMESTAMP '2021-12-01 00:00:00' "
    "AND timestamp < TIMESTAMP '2022-01-01 00:00:00'),\nvalid AS (SELECT * FROM month WHERE mmsi IS NOT NULL "
    "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) "
    "AND NOT isnan(longitude)),\narea AS (", 1
) + """
SELECT 'month' AS stage, count(*) AS rows, count(DISTINCT mmsi) AS vessels FROM month
UNION ALL SELECT 'valid', count(*), count(DISTINCT mmsi) FROM valid
UNION ALL SELECT 'area', count(*), count(DISTINCT mmsi) FROM area
UNION ALL SELECT 'moving', count(*), count(DISTINCT mmsi) FROM clean
UNION ALL SELECT 'candidates', (SELECT count(*) FROM candidates),
  (SELECT count(DISTINCT m) FROM (SELECT mmsi_a AS m FROM candidates UNION ALL SELECT mmsi_b FROM candidates))"""

SPACETIME_INDEX = "WITH" + CLEAN_CTES + """
SELECT line_id, mmsi, timestamp, latitude, longitude,
  (longitude - 14.245) * (111.320 * cos(radians(55.225))) AS x_km,
  (latitude - 55.225) * 110.574 AS y_km,
  CAST(floor(epoch(timestamp) / 60) AS BIGINT) AS bucket_t,
  CAST(floor((longitude - 14.245) * (111.320 * cos(radians(55.225))) / 0.125) AS BIGINT) AS bucket_x,
  CAST(floor((latitude - 55.225) * 110.574 / 0.125) AS BIGINT) AS bucket_y
FROM clean"""

VESSEL_PAIR_CLOSEST_APPROACH = "WITH" + PAIRS_CTES + """
SELECT mmsi_a, mmsi_b, count(*) AS n_pairs, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
  min(separation_m) AS min_separation_m,
  arg_min(event_timestamp, (separation_m, time_gap_seconds, event_timestamp, ts_a, ts_b)) AS closest_event_timestamp,
  arg_min(time_gap_seconds, (separation_m, time_gap_seconds, event_timestamp, ts_a, ts_b)) AS closest_time_gap_seconds,
  arg_min(event_latitude, (separation_m, time_gap_seconds, event_timestamp, ts_a, ts_b)) AS closest_latitude,
  arg_min(event_longitude, (separation_m, time_gap_seconds, event_timestamp, ts_a, ts_b)) AS closest_longitude
FROM pairs GROUP BY mmsi_a, mmsi_b"""

NEAREST_ENCOUNTER_PER_VESSEL = "WITH" + PAIRS_CTES + """,
both_sides AS (
  SELECT mmsi_a AS mmsi, mmsi_b AS other_mmsi, separation_m, time_gap_seconds, event_timestamp FROM pairs
  UNION ALL SELECT mmsi_b, mmsi_a, separation_m, time_gap_seconds, event_timestamp FROM pairs
)
SELECT mmsi,
  arg_min(other_mmsi, (separation_m, time_gap_seconds, event_timestamp, other_mmsi)) AS other_mmsi,
  min(separation_m) AS separation_m,
  arg_min(time_gap_seconds, (separation_m, time_gap_seconds, event_timestamp, other_mmsi)) AS time_gap_seconds,
  arg_min(event_timestamp, (separation_m, time_gap_seconds, event_timestamp, other_mmsi)) AS event_timestamp,
  count(DISTINCT other_mmsi) AS n_others
FROM both_sides GROUP BY mmsi"""

DAILY_ENCOUNTER_SUMMARY = "WITH" + PAIRS_CTES + """,
d AS (SELECT CAST(event_timestamp AS DATE) AS day, * FROM pairs),
ranked AS (SELECT day, separation_m, row_number() OVER (PARTITION BY day ORDER BY separation_m) AS rn,
           count(*) OVER (PARTITION BY day) AS n FROM d)
SELECT d.day, count(*) AS report_pairs, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs,
  (SELECT count(DISTINCT m) FROM (SELECT mmsi_a AS m FROM d d2 WHERE d2.day = d.day
                                  UNION ALL SELECT mmsi_b FROM d d3 WHERE d3.day = d.day)) AS vessels,
  min(separation_m) AS min_separation_m,
  (SELECT separation_m FROM ranked r WHERE r.day = d.day AND r.rn = CAST(ceil(r.n / 2.0) AS BIGINT)) AS median_separation_m
FROM d GROUP BY d.day"""

ENCOUNTER_HOTSPOTS = "WITH" + PAIRS_CTES + """
SELECT floor(event_latitude * 100) / 100 AS cell_lat, floor(event_longitude * 100) / 100 AS cell_lon,
  count(*) AS report_pairs, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs, min(separation_m) AS min_separation_m,
  min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM pairs GROUP BY 1, 2"""

ALL_SUPPORTED_ENCOUNTERS = "WITH" + PAIRS_CTES + f""",
moments AS (SELECT mmsi_a AS mmsi, event_timestamp FROM pairs UNION SELECT mmsi_b, event_timestamp FROM pairs),
st AS (
  SELECT m.mmsi, m.event_timestamp, count(c.timestamp) AS n,
    count(*) FILTER (WHERE c.timestamp < m.event_timestamp) AS nb,
    count(*) FILTER (WHERE c.timestamp > m.event_timestamp) AS na, avg(c.sog) AS s
  FROM moments m LEFT JOIN clean c
    ON c.mmsi = m.mmsi AND c.timestamp BETWEEN m.event_timestamp - INTERVAL 600 SECOND AND m.event_timestamp + INTERVAL 600 SECOND
  GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY {", ".join("p." + c for c in PAIR_ORDER.split(", "))}) AS rank, p.mmsi_a, p.mmsi_b, p.ts_a, p.ts_b, p.event_timestamp,
  p.separation_m, p.time_gap_seconds,
  sa.n AS points_a, sa.nb AS before_a, sa.na AS after_a, sa.s AS avg_sog_a,
  sb.n AS points_b, sb.nb AS before_b, sb.na AS after_b, sb.s AS avg_sog_b,
  sa.n >= 4 AND sa.nb >= 1 AND sa.na >= 1 AND sb.n >= 4 AND sb.nb >= 1 AND sb.na >= 1 AS supported
FROM pairs p
JOIN st sa ON sa.mmsi = p.mmsi_a AND sa.event_timestamp = p.event_timestamp
JOIN st sb ON sb.mmsi = p.mmsi_b AND sb.event_timestamp = p.event_timestamp"""

TRACK_POLYLINES = "WITH" + SUPPORT_CTES + """,
traj AS (
  SELECT c.mmsi, c.vessel_name, c.timestamp, c.latitude, c.longitude
  FROM clean c JOIN event e ON c.mmsi IN (e.mmsi_a, e.mmsi_b)
   AND c.timestamp BETWEEN e.event_timestamp - INTERVAL 600 SECOND AND e.event_timestamp + INTERVAL 600 SECOND
), labelled AS (
  SELECT *, CAST(mmsi AS VARCHAR) || ' - ' || CASE WHEN vessel_name IS NULL OR vessel_name = '' THEN 'UNKNOWN'
                                                   ELSE vessel_name END AS label
  FROM traj
)
SELECT label, mmsi, count(*) AS n_points,
  arg_min(timestamp, (timestamp, latitude, longitude)) AS first_timestamp,
  arg_min(latitude, (timestamp, latitude, longitude)) AS first_latitude,
  arg_min(longitude, (timestamp, latitude, longitude)) AS first_longitude,
  arg_max(timestamp, (timestamp, latitude, longitude)) AS last_timestamp,
  arg_max(latitude, (timestamp, latitude, longitude)) AS last_latitude,
  arg_max(longitude, (timestamp, latitude, longitude)) AS last_longitude,
  list({'timestamp': timestamp, 'latitude': latitude, 'longitude': longitude} ORDER BY timestamp, latitude, longitude) AS path
FROM labelled GROUP BY label, mmsi"""
