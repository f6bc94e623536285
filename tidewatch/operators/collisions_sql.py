"""Reference SQL (DuckDB dialect) for collision courses and what follows an encounter, as plain pair loops."""

from __future__ import annotations

from tidewatch.operators.proximity_sql import PAIRS_CTES

COLLISION_COURSE_WARNINGS = "WITH" + PAIRS_CTES + """,
known AS (
  SELECT *, CAST(ceil(epoch_us(timestamp) / 60e6) * 60 AS BIGINT) AS m
  FROM clean WHERE sog IS NOT NULL AND cog >= 0 AND cog < 360 AND NOT isnan(cog)
), latest AS (
  SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY mmsi, m ORDER BY timestamp DESC, line_id DESC) = 1
), moving AS (
  SELECT mmsi, m, m - epoch_us(timestamp) / 1e6 AS s,
    (longitude - 14.245) * 111.320 * cos(radians(55.225)) AS px, (latitude - 55.225) * 110.574 AS py,
    sog * 1.852 / 3600 * sin(radians(cog)) AS vx, sog * 1.852 / 3600 * cos(radians(cog)) AS vy
  FROM latest
), states AS (
  SELECT mmsi, m, px + vx * s AS x, py + vy * s AS y, vx, vy FROM moving
), relative AS (
  SELECT a.m, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, b.x - a.x AS dx, b.y - a.y AS dy, b.vx - a.vx AS vx, b.vy - a.vy AS vy
  FROM states a JOIN states b ON a.m = b.m AND a.mmsi < b.mmsi
), timed AS (
  SELECT *, CASE WHEN vx = 0 AND vy = 0 THEN 0.0 ELSE least(greatest(-(dx * vx + dy * vy) / (vx * vx + vy * vy), 0.0), 600.0) END AS t
  FROM relative
), warned AS (
  SELECT to_timestamp(m) AS minute, mmsi_a, mmsi_b, sqrt(dx * dx + dy * dy) * 1000 AS distance_m, t AS seconds_to_cpa,
    sqrt((dx + vx * t) * (dx + vx * t) + (dy + vy * t) * (dy + vy * t)) * 1000 AS predicted_cpa_m
  FROM timed
)
SELECT *, EXISTS (
    SELECT 1 FROM pairs p WHERE p.mmsi_a = w.mmsi_a AND p.mmsi_b = w.mmsi_b
      AND p.event_timestamp BETWEEN w.minute AND w.minute + INTERVAL 600 SECOND
  ) AS happened
FROM warned w WHERE predicted_cpa_m <= 80"""

COLLISION_AFTERMATH = "WITH" + PAIRS_CTES + """,
marked AS (
  SELECT *, CASE WHEN event_timestamp <= lag(event_timestamp) OVER w + INTERVAL 600 SECOND THEN 0 ELSE 1 END AS starts
  FROM pairs WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp, ts_a, ts_b)
), numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY event_timestamp, ts_a, ts_b) AS INT) AS episode_no FROM marked
), closest AS (
  SELECT mmsi_a, mmsi_b, episode_no, greatest(ts_a, ts_b) AS closest_ts, separation_m AS min_separation_m
  FROM numbered QUALIFY row_number() OVER (
    PARTITION BY mmsi_a, mmsi_b, episode_no ORDER BY separation_m, time_gap_seconds, event_timestamp, ts_a, ts_b) = 1
), sides AS (
  SELECT DISTINCT mmsi_a AS mmsi, closest_ts FROM closest UNION SELECT DISTINCT mmsi_b, closest_ts FROM closest
), heard AS (
  SELECT s.mmsi, s.closest_ts, t.timestamp, t.line_id, t.sog, t.timestamp <= s.closest_ts + INTERVAL 600 SECOND AS watched
  FROM sides s LEFT JOIN typed t ON t.mmsi = s.mmsi AND t.timestamp > s.closest_ts + INTERVAL 45 SECOND
), fates AS (
  SELECT mmsi, closest_ts, CAST(floor((epoch_us(min(timestamp)) - epoch_us(closest_ts)) / 1e6) AS BIGINT) AS silence_s,
    count(*) FILTER (WHERE watched) AS n,
    arg_max(sog, (timestamp, -line_id)) FILTER (WHERE watched AND sog BETWEEN 0 AND 75) AS last_sog
  FROM heard GROUP BY mmsi, closest_ts
), outcomes AS (
  SELECT *, CASE WHEN n = 0 THEN 'silent' WHEN last_sog IS NULL THEN 'unknown' WHEN last_sog < 0.6 THEN 'stopped' ELSE 'moving' END AS outcome
  FROM fates
)
SELECT c.mmsi_a, c.mmsi_b, c.episode_no, c.closest_ts, c.min_separation_m, a.outcome AS outcome_a, a.silence_s AS silence_a_s,
  b.outcome AS outcome_b, b.silence_s AS silence_b_s,
  a.outcome IN ('silent', 'stopped') OR b.outcome IN ('silent', 'stopped') AS suspect
FROM closest c JOIN outcomes a ON a.mmsi = c.mmsi_a AND a.closest_ts = c.closest_ts JOIN outcomes b ON b.mmsi = c.mmsi_b AND b.closest_ts = c.closest_ts"""
