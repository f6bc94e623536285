"""Voyages between ports against a plain loop. All tracks are made up."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from made_up import line, reports
from tidewatch.operators.audits import unidentified_report_recovery
from tidewatch.operators.motion import anchorage_reports, port_to_port_voyages
from tidewatch.sources.positions import typed_positions

START = datetime(2021, 12, 5, tzinfo=timezone.utc)
CALLS = "mmsi bigint, timestamp timestamp, line_id bigint, latitude double, longitude double, cluster bigint"


def kilometres(a, b) -> float:
    (la, oa), (lb, ob) = ([math.radians(v) for v in p] for p in (a, b))
    return 2 * 6371.0088 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2))


def test_voyages_equal_a_plain_loop(spark):
    pick, ports = random.Random(8), {1: (55.0, 14.0), 2: (55.3, 14.2), 3: (56.0, 15.0)}
    rows = []
    for i in range(600):
        port = pick.choice([1, 1, 1, 2, 3])
        rows.append((pick.choice([7, 7, 7, 8]), START + timedelta(seconds=600 * pick.randrange(400)), i, *ports[port], port))
    wanted = []
    for ship in (7, 8):
        track = sorted((r for r in rows if r[0] == ship), key=lambda r: (r[1], r[2]))
        for before, after in zip(track, track[1:]):
            seconds, km = (after[1] - before[1]).total_seconds(), kilometres(before[3:5], after[3:5])
            if before[5] != after[5] and seconds > 0 and km / (seconds / 3600) / 1.852 <= 75:
                wanted.append((ship, before[5], after[5], int(seconds), round(km, 6)))
    table = spark.createDataFrame(rows + [(*rows[0][:2], 9999, *rows[0][3:])], CALLS)
    for chunk_s in (3600, 86_400):
        found = port_to_port_voyages(table, 75.0, chunk_s).orderBy("mmsi", "departure_ts").collect()
        assert [(r.mmsi, r.origin_cluster, r.destination_cluster, r.duration_s, round(r.direct_km, 6)) for r in found] == wanted
    assert 20 < len(wanted) < 300


def test_voyage_between_two_harbours_from_raw_reports(spark):
    lines = []
    for n in range(30):
        for ship in (219000001, 219000002):
            lines.append(line(len(lines), ship, START + timedelta(minutes=n), 55.0001, 14.0001, sog=0.1))
            later = START + timedelta(hours=5, minutes=n)
            lines.append(line(len(lines), ship, later, 55.5001, 14.0001, sog=0.1, nav_status="Moored"))
    # One report from the first harbour in the middle of the stay at the second: an error of position.
    lines.append(line(9000, 219000001, START + timedelta(hours=5, minutes=10, seconds=30), 55.0001, 14.0001, sog=0.1))
    calls = anchorage_reports(typed_positions(reports(spark, lines)))
    found = port_to_port_voyages(calls, 75.0).orderBy("mmsi").collect()
    assert [(r.mmsi, r.duration_s) for r in found] == [(219000001, 4 * 3600 + 31 * 60), (219000002, 4 * 3600 + 31 * 60)]
    assert len({(r.origin_cluster, r.destination_cluster) for r in found}) == 1


def test_ships_recovered_by_call_sign(spark):
    at = lambda s: START + timedelta(seconds=s)
    ships = [(1, 219000001, 0, " oxAB "), (2, 219000001, 1, "OXAB"), (3, 219000002, 0, "OXCD"), (4, 219000003, 0, "OXCD"), (5, 219000004, 0, "Unknown")]
    lost = [
        (10, None, 0, "OXAB"), (11, "n/a", 2, "oxab "), (12, "n/a", 2, "oxab "), (13, "12", 2, "OXCD"), (14, "", 2, "UNKNOWN"), (15, "x", 2, None), (16, "x", 2, "NEW"),
    ]
    lines = [line(i, ship, at(s), 55, 14, callsign=sign) for i, ship, s, sign in ships + lost]
    lines += [line(20, "x", at(9), "NaN", 14, callsign="OXAB"), line(21, "x", at(9), 91, 14, callsign="OXAB"), line(22, "x", at(9), None, 14, callsign="OXAB")]
    found = {r.line_id: (r.mmsi_text, r.recovered_mmsi, r.adds_position) for r in unidentified_report_recovery(reports(spark, lines)).collect()}
    ship = 219000001
    assert found == {
        10: (None, ship, False), 11: ("n/a", ship, True), 12: ("n/a", ship, True), 13: ("12", None, False), 14: ("", None, False), 15: ("x", None, False),
        16: ("x", None, False), 20: ("x", ship, False), 21: ("x", ship, False), 22: ("x", ship, False),
    }
