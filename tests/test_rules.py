"""Boundary cases of typing, cleaning and the encounter rules, on small hand-made frames.

All vessel ids, names and positions below are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.functions.parsing import parse_double, parse_long, parse_report_time
from tidewatch.operators.graph import connected_components
from tidewatch.operators.motion import cpa_interpolated, track_anomaly_scores
from tidewatch.plans import jobs

UTC = timezone.utc
T0 = datetime(2021, 12, 5, 12, 0, 0, tzinfo=UTC)
TYPED = (
    "line_id bigint, timestamp timestamp, mmsi bigint, latitude double, longitude double, nav_status string, "
    "sog double, cog double, heading double, vessel_name string, ship_type string"
)


def secs(ts: datetime) -> int:
    """Seconds after T0 of a collected timestamp (naive, in the session's UTC zone)."""
    return int(ts.replace(tzinfo=UTC).timestamp() - T0.timestamp())


def typed_rows(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(line_id=i + 1, timestamp=T0, mmsi=219000001, latitude=55.225, longitude=14.245,
                    nav_status="Under way using engine", sog=10.0, cog=90.0, heading=90.0,
                    vessel_name="TEST ONE", ship_type="Cargo")
        base.update(r)
        full.append(tuple(base[c.split()[0]] for c in TYPED.split(", ")))
    return spark.createDataFrame(full, TYPED)


def test_time_layouts_and_bad_text(spark):
    texts = ["02/12/2021 03:04:05", "2021-12-02 03:04:05", "2021-12-02T04:04:05+01:00",
             "31/11/2021 00:00:00", "2/12/2021 3:04:05", "junk", "", None, "NaT", "12/31/2021 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_report_time("t"))).collect()]
    instant = int(datetime(2021, 12, 2, 3, 4, 5, tzinfo=UTC).timestamp())
    assert got == [instant, instant, instant] + [None] * 7


def test_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("02/12/2021 03:04:05",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(F.unix_seconds(parse_report_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(datetime(2021, 12, 2, 3, 4, 5, tzinfo=UTC).timestamp())


def test_numbers(spark):
    df = spark.createDataFrame([(" 219000001 ",), ("2.19E8",), ("123.0",), ("n/a",), ("",), ("NaN",), ("91",)], "s string")
    rows = df.select(parse_long("s"), parse_double("s")).collect()
    assert [r[0] for r in rows] == [219000001, None, None, None, None, None, 91]
    doubles = [r[1] for r in rows]
    assert doubles[:5] == [219000001.0, 2.19e8, 123.0, None, None]
    assert doubles[5] != doubles[5] and doubles[6] == 91.0


def _track(spark, points, mmsi=219000001, **extra):
    rows = []
    for i, (dt, lat, lon, sog) in enumerate(points):
        row = dict(timestamp=T0 + timedelta(seconds=dt), mmsi=mmsi, latitude=lat, longitude=lon, sog=sog)
        row.update(extra)
        rows.append(row)
    return rows


def _pair_rows(spark, gap_s, dlat):
    a = dict(mmsi=219000001, timestamp=T0, latitude=55.0, longitude=14.0)
    b = dict(mmsi=219000002, timestamp=T0 + timedelta(seconds=gap_s), latitude=55.0 + dlat, longitude=14.0)
    return typed_rows(spark, [a, b])


def test_times_and_numbers_must_match_to_the_end(spark):
    texts = ["2021-12-02T03:04:05.1234567Z", "2021-12-02 03:04:05\n", "2021-12-02T03:04:05+99:99", "2021-12-02T03:04:05+01:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_report_time("t")).alias("m")).collect()
    noon = 1638414245_000000
    assert [r.m for r in rows] == [noon + 123456, None, None, noon - 3600_000000]


def test_a_lone_point_has_no_speed_score(spark):
    point = [(1, 7, datetime(2021, 12, 3), 55.0, 14.0, 12.0, 11.0)]
    clean = spark.createDataFrame(point, "line_id long, mmsi long, timestamp timestamp, latitude double, longitude double, sog double, implied_sog double")
    row = track_anomaly_scores(clean).first()
    assert row.sog_z is None and row.score == 0.2


def test_speed_scores_among_steady_traffic(spark):
    # Made-up speeds: all others sail at one speed, one vessel a step of 0.1 knots faster.
    for base in (10.1, 12.3):
        rows = [(i, i, datetime(2021, 12, 3), 55.0, 14.0, base + (i == 0) * 0.1, None) for i in range(9)]
        clean = spark.createDataFrame(rows, "line_id long, mmsi long, timestamp timestamp, latitude double, longitude double, sog double, implied_sog double")
        scores = {r.line_id: r.sog_z for r in track_anomaly_scores(clean).collect()}
        assert abs(scores[0] - 1) < 1e-6 and all(-0.2 < scores[i] < 0 for i in range(1, 9))


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 950)], "a long, b long")
    labels = {r.id: r.label for r in connected_components(links, "a", "b").collect()}
    assert labels == {i: 0 for i in range(301)} | {900: 900, 950: 900}


def test_fast_crossings_between_full_minutes_are_found(spark):
    # Two vessels meet head-on at 76 knots, 1173 m apart at both full minutes; a third passes 2 km off.
    tracks_of = {219000001: (55.19473, 55.20527, 14.2), 219000002: (55.20527, 55.19473, 14.2), 219000003: (55.2, 55.2, 14.2315)}
    rows = [
        dict(mmsi=mmsi, timestamp=T0 + timedelta(minutes=i), latitude=ends[i], longitude=ends[2])
        for mmsi, ends in tracks_of.items() for i in (0, 1)
    ]
    (met,) = cpa_interpolated(typed_rows(spark, rows), S).collect()
    assert (met.mmsi_a, met.mmsi_b, secs(met.cpa_timestamp)) == (219000001, 219000002, 30)
    assert met.cpa_distance_m < 0.01


def test_anchorages_are_found_anywhere_and_at_any_time(spark, monkeypatch):
    far = dict(latitude=57.7212, longitude=10.5912, timestamp=datetime(2022, 3, 1, tzinfo=UTC), nav_status="Moored")
    rows = [dict(far, mmsi=219000001 + i % 2) for i in range(20)] + [dict(far, latitude=91.0, mmsi=219000001 + i % 2) for i in range(20)]
    monkeypatch.setattr(jobs, "_typed", lambda spark, folder: typed_rows(spark, rows))
    found = jobs.anchorage_clusters(spark, "").collect()
    assert [(r.reports, r.vessels, round(r.centre_latitude, 4)) for r in found] == [(20, 2, 57.7212)]
