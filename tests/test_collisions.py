"""Collision courses against a loop over all pairs, and what follows an encounter. All tracks are made up."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from made_up import line, reports
from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.operators.collisions import CourseRules, collision_aftermath, collision_course_warnings
from tidewatch.sources.positions import typed_positions

NOON = datetime(2021, 12, 5, 12, tzinfo=timezone.utc)
CLEAN = "line_id bigint, mmsi bigint, timestamp timestamp, latitude double, longitude double, sog double, cog double"
PAIRS = "mmsi_a bigint, mmsi_b bigint, event_timestamp timestamp"


def brute_force(points: list[tuple]) -> dict:
    """Smallest distance of every two vessels over the next ten minutes, by their latest points of the minute before."""
    scale = 111.320 * math.cos(math.radians(55.225))
    states: dict = {}
    for line_id, mmsi, time, lat, lon, sog, cog in sorted(points, key=lambda p: (p[2], p[0])):
        if sog is None or cog is None or not 0 <= cog < 360:
            continue
        minute = math.ceil(time.timestamp() / 60) * 60
        speed, ahead = sog * 1.852 / 3600, minute - time.timestamp()
        vx, vy = speed * math.sin(math.radians(cog)), speed * math.cos(math.radians(cog))
        states[minute, mmsi] = ((lon - 14.245) * scale + vx * ahead, (lat - 55.225) * 110.574 + vy * ahead, vx, vy)
    found = {}
    for (minute, a), p in states.items():
        for (other, b), q in states.items():
            if minute == other and a < b:
                dx, dy, vx, vy = (q[i] - p[i] for i in range(4))
                t = min(max(-(dx * vx + dy * vy) / (vx * vx + vy * vy), 0), 600) if vx or vy else 0
                cpa = math.hypot(dx + vx * t, dy + vy * t) * 1000
                if cpa <= 80:
                    found[minute, a, b] = (math.hypot(dx, dy) * 1000, t, cpa)
    return found


def test_warnings_equal_a_loop_over_all_pairs(spark):
    pick, points = random.Random(2), []
    for i in range(500):
        time = NOON + timedelta(seconds=pick.randrange(180))
        sog, cog = pick.choice([0.0, 5.0, 12.5, 40.0, 75.0, None]), pick.choice([0.0, 45.0, 90.0, 200.5, 359.9, 360.0, math.nan, None])
        points.append((i, pick.randrange(150), time, 55.225 + pick.uniform(-0.05, 0.05), 14.245 + pick.uniform(-0.08, 0.08), sog, cog))
    # Side by side at the same speed: their distance never changes, so it counts at once.
    points += [(900 + i, 900 + i, NOON, 55.225 + i * 0.0005, 14.245, 10.0, 90.0) for i in range(3)]
    pairs = spark.createDataFrame([(900, 901, NOON + timedelta(seconds=600)), (901, 902, NOON + timedelta(seconds=601))], PAIRS)
    wanted = brute_force(points)
    assert len(wanted) > 20
    for rules in (CourseRules(), CourseRules(step_s=250, cell_km=0.3)):
        rows = collision_course_warnings(spark.createDataFrame(points, CLEAN), pairs, S, rules).collect()
        found = {(int(r.minute.replace(tzinfo=r.minute.tzinfo or timezone.utc).timestamp()), r.mmsi_a, r.mmsi_b): r for r in rows}
        assert len(found) == len(rows) and found.keys() == wanted.keys()
        for key, (distance, seconds, cpa) in wanted.items():
            r = found[key]
            assert math.isclose(r.distance_m, distance, abs_tol=1e-6) and math.isclose(r.predicted_cpa_m, cpa, abs_tol=1e-6)
            assert math.isclose(r.seconds_to_cpa, seconds, abs_tol=1e-6)
            assert r.happened == (key[1:] == (900, 901))
        assert found[int(NOON.timestamp()), 900, 901].seconds_to_cpa == 0


def test_what_follows_an_encounter(spark):
    at = lambda seconds: NOON + timedelta(seconds=seconds)
    after = {
        1: [(30, 0.0), (46, 9.0), (600, 0.5), (601, 9.0)],  # stopped: its last watched report decides
        2: [(45, 0.0), (86_400 * 40, 3.0)],  # silent for weeks
        3: [(100, 102.3), (200, None)],  # no plausible speed
        4: [(100, 0.1), (500, 7.0)],
        5: [],  # never heard again
    }
    lines = [line(n, ship, at(s), 10.0, 20.0, sog=sog) for ship, rows in after.items() for n, (s, sog) in enumerate(rows)]
    pairs = [(1, 2), (3, 4), (4, 5)]
    episodes = spark.createDataFrame([(a, b, 1, NOON, 5.0) for a, b in pairs], "mmsi_a bigint, mmsi_b bigint, episode_no int, closest_ts timestamp, min_separation_m double")
    found = collision_aftermath(episodes, typed_positions(reports(spark, lines)), S.cleaning).orderBy("mmsi_a").collect()
    assert [tuple(r)[5:] for r in found] == [
        ("stopped", 46, "silent", 86_400 * 40, True), ("unknown", 100, "moving", 100, False), ("moving", 100, "silent", None, True),
    ]
