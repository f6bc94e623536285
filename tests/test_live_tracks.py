"""Positions and tracks from a feed that is stopped and started again. All reports are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from made_up import line, reports

from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.sources.positions import typed_positions
from tidewatch.streaming import jobs
from tidewatch.streaming.feed import read_batches, read_feed, run_to_end

START = datetime(2021, 12, 3, 6)


@pytest.fixture()
def hours():
    """Two ships side by side for four hours, by two hours of arrival: every sixth report comes again, some late, some of them too late."""
    lines = []
    for n in range(240):
        moment, lat = START + timedelta(minutes=n), S.area.centre_lat + n * 0.002 + 0.5 * (n % 50 == 7)
        for ship in (0, 1):
            report = lambda k, delay: line(10 * n + 2 * k + ship, 219000001 + ship, moment, round(lat + ship * 0.0003, 6), S.area.centre_lon, moment + delay)
            lines.append(report(0, timedelta(minutes=40 if n % 9 == 0 else 0, seconds=1)))
            if n % 6 == 0:
                lines.append(report(1, timedelta(minutes=59 if n % 4 == 0 else 61)))
    # A line without a ship that only moves the feed's time on.
    lines.append(line(9999, None, START + timedelta(days=2), None, None))
    found = {}
    for row in sorted(lines, key=lambda row: (row["received_at"], row["line_id"])):
        found.setdefault(row["received_at"].replace(hour=row["received_at"].hour // 2 * 2, minute=0, second=0), []).append(row)
    return list(found.values())


def on_time(hours):
    moment = lambda row: datetime.fromisoformat(row["timestamp_text"])
    return [row for rows in hours for row in rows if row["received_at"] - moment(row) <= timedelta(hours=1)]


def replay(spark, folder, hours, start):
    """Start the job anew after the first two hours, with the checkpoint it has left."""
    feed = os.path.join(folder, "feed")
    for part in (hours[:2], hours[2:]):
        for rows in part:
            reports(spark, rows).coalesce(1).write.mode("append").parquet(feed)
        run_to_end(start(read_feed(spark, feed, reports(spark, []).schema)))


def test_first_arrivals_survive_a_restart(spark, scratch_dir, hours):
    table, checkpoint = (os.path.join(scratch_dir, name) for name in ("table", "checkpoint"))
    replay(spark, scratch_dir, hours, lambda stream: jobs.start_dedupe(stream, table, checkpoint))
    first = {}
    for row in on_time(hours):
        if row["mmsi"]:
            first.setdefault((row["mmsi"], row["timestamp_text"], row["latitude"]), row["line_id"])
    assert sorted(r.line_id for r in read_batches(spark, table, jobs.DEDUPE_SCHEMA).collect()) == sorted(first.values())
    # Only positions that can still be repeated are kept.
    assert spark.read.parquet(f"{checkpoint}/seen/batch_id={len(hours) - 1}").isEmpty()
