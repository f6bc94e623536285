"""Live window counts over a feed that is stopped and started again. All reports are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

from made_up import line, reports
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.streaming.feed import read_batches, read_feed, run_to_end
from tidewatch.streaming.jobs import COUNT_SCHEMA, start_area_counts

START = datetime(2021, 12, 3, 6)


def test_counts_survive_a_restart(spark, scratch_dir):
    feed, table, checkpoint = (os.path.join(scratch_dir, name) for name in ("feed", "table", "checkpoint"))
    lat, lon = S.area.centre_lat, S.area.centre_lon
    lines, wanted = defaultdict(list), defaultdict(lambda: [0, set()])
    for n in range(240):
        # Every minute one report; each ninth waits 50 minutes for its arrival, each tenth two hours, which is too late.
        moment = START + timedelta(minutes=n)
        delay = timedelta(hours=2) if n % 10 == 0 else timedelta(minutes=50) if n % 9 == 0 else timedelta(seconds=1)
        vessel, outside = 219000001 + n % 4, n % 7 == 0
        arrival = moment + delay
        lines[arrival.replace(minute=0, second=0)].append(line(n, vessel, moment, lat + 5 * outside, lon, arrival))
        if delay < timedelta(hours=1) and not outside:
            window = wanted[moment.replace(minute=n % 60 // 10 * 10)]
            window[0] += 1
            window[1].add(vessel)
    # Lines without a ship that only move the feed's time on.
    for day in (1, 2, 3):
        lines[START + timedelta(days=day)].append(line(1000 + day, None, START + timedelta(days=day), lat, lon))

    def run(hours):
        for hour in hours:
            reports(spark, lines[hour]).coalesce(1).write.mode("append").parquet(feed)
        run_to_end(start_area_counts(read_feed(spark, feed, reports(spark, []).schema), S, table, checkpoint))
        seconds = F.unix_seconds("window_start").alias("start")
        return sorted(map(tuple, read_batches(spark, table, COUNT_SCHEMA).select(seconds, "reports", "vessels").collect()))

    epoch = datetime(1970, 1, 1)
    want = sorted((int((start - epoch).total_seconds()), n, len(vessels)) for start, (n, vessels) in wanted.items())
    hours = sorted(lines)
    first = run(hours[:3])
    assert first == want[: len(first)] and len(first) < len(want)
    assert run(hours[3:]) == want
