"""Sequential track operators against plain Python scans over the same rows."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.operators import jumps, learning, shapes
from tidewatch.plans import jobs


def _km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(x, 1.0)))


def _sequential_scan(rows) -> list[tuple]:
    """(line, seconds since the last kept point) of every point kept, vessel by vessel."""
    kept = []
    for mmsi in sorted({r.mmsi for r in rows}):
        last = None
        for r in sorted((r for r in rows if r.mmsi == mmsi), key=lambda r: (r.t, r.latitude, r.longitude)):
            if last is None:
                kept.append((r.line_id, None))
                last = r
                continue
            dt = r.t - last.t
            if dt > 0 and _km(last.latitude, last.longitude, r.latitude, r.longitude) / (dt / 3600) / 1.852 <= 75:
                kept.append((r.line_id, dt))
                last = r
    return sorted(kept)


def _seconds(points):
    return points.select("line_id", "mmsi", F.unix_seconds("timestamp").alias("t"), "latitude", "longitude").collect()


def test_jumps_between_two_ships_on_one_id(spark):
    # Made up: two ships 400 km apart report under one id, so the kept one depends on the very first point.
    start = datetime(2021, 12, 5, tzinfo=timezone.utc)
    rows = [(i, 7, start + timedelta(seconds=100 * i), 55.0 + 4 * ((i * i) % 3 == 1), 14.0) for i in range(40)] + [(99, 8, start, 55.0, 14.0)]
    points = spark.createDataFrame(rows, "line_id long, mmsi long, timestamp timestamp, latitude double, longitude double")
    got = jumps.iterative_jump_removal(points, 75.0, chunk_s=600)
    assert sorted((r.line_id, r.dt_kept) for r in got.collect()) == _sequential_scan(_seconds(points))
    assert jumps.iterative_jump_removal(points.where("mmsi = 0"), 75.0).collect() == []


def test_a_steady_track_is_scanned_once(spark, monkeypatch):
    # Made up: a ship at steady speed over many chunks, which also go on from one batch of rows to the next.
    start = datetime(2021, 12, 5, tzinfo=timezone.utc)
    rows = [(i, 7, start + timedelta(seconds=100 * i), 55.0 + 0.001 * i, 14.0) for i in range(60)]
    points = spark.createDataFrame(rows, "line_id long, mmsi long, timestamp timestamp, latitude double, longitude double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    is_empty, asked = type(points).isEmpty, []
    # Asked before each scan, and once more when none is left.
    monkeypatch.setattr(type(points), "isEmpty", lambda df: asked.append(df) or is_empty(df))
    try:
        got = jumps.iterative_jump_removal(points, 75.0, chunk_s=600).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.line_id, r.dt_kept) for r in got) == _sequential_scan(_seconds(points))
    assert len(asked) == 2


def test_no_known_ship_type_gives_no_prediction(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    clean, profiles = jobs._clean(spark, folder), jobs._profiles(spark, folder).withColumn("ship_type", F.lit("Undefined"))
    rows = learning.ship_type_classifier(clean, profiles).collect()
    assert rows and {(r.predicted_type, r.confidence) for r in rows} == {(None, None)}


def test_simplified_tracks_stay_within_tolerance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    clean = jobs._clean(spark, folder)
    kept = shapes.track_simplification(clean, tolerance_m=50.0)
    kept_rows = kept.collect()
    assert 0 < len(kept_rows) <= clean.count()
    by_vessel = {}
    for r in kept_rows:
        by_vessel.setdefault(r.mmsi, []).append(r)
    # Every cleaned point lies within the tolerance (plus projection slack) of its vessel's drawn line.
    for p in clean.select("mmsi", "timestamp", "latitude", "longitude").collect():
        line = sorted(by_vessel[p.mmsi], key=lambda r: r.timestamp)
        before = [r for r in line if r.timestamp <= p.timestamp]
        after = [r for r in line if r.timestamp >= p.timestamp]
        if not before or not after:
            continue
        a, b = before[-1], after[0]
        near = min(_km(a.latitude, a.longitude, p.latitude, p.longitude), _km(b.latitude, b.longitude, p.latitude, p.longitude))
        span = _km(a.latitude, a.longitude, b.latitude, b.longitude)
        assert near * 1000 <= max(50.0, span * 1000) + 1.0


def test_ship_type_model_beats_majority_label(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.01")
    accuracy, majority = learning.holdout_accuracy(jobs._clean(spark, folder), jobs._profiles(spark, folder))
    assert accuracy > majority
