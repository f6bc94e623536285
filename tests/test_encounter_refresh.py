"""The table of encounter pairs, kept current day by day, against a full recomputation. All reports are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from made_up import line, reports
from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.plans import encounter_refresh
from tidewatch.plans.encounter_refresh import refresh_encounters
from tidewatch.sources.positions import typed_positions

START = datetime(2021, 12, 5, 22, tzinfo=timezone.utc)
PAIR = ["mmsi_a", "mmsi_b", "ts_a", "ts_b", "lat_a", "lon_a", "lat_b", "lon_b", "separation_m"]


@pytest.fixture(scope="module")
def raw(spark):
    """Ships in one small patch of sea for four hours around midnight; many reports come days late, some twice or as spikes."""
    pick, lines = random.Random(11), []
    for ship in range(10):
        lat, lon = 55.2 + pick.uniform(0, 0.004), 14.2
        for minute in range(0, 240, 2):
            if 80 < minute < 200 and ship % 3 == 0:
                continue
            moment = START + timedelta(minutes=minute, seconds=pick.randrange(60))
            lon += pick.uniform(-0.001, 0.0012)
            spike = pick.choice([0] * 15 + [0.5])
            late = timedelta(days=pick.choice([0] * 6 + [1, 2, 3]), hours=pick.choice([0, 0, 5]))
            status = pick.choice([None] * 9 + ["Moored"])
            for _ in range(pick.choice([1] * 8 + [2])):
                lines.append(line(pick.randrange(10**9), 219000000 + ship, moment, lat + spike, lon, moment + late, nav_status=status, sog=pick.choice([0, 5, None])))
                late += timedelta(days=pick.choice([0, 1]))
                status = None
    return reports(spark, lines).cache()


@pytest.fixture(scope="module")
def changes(raw, tmp_path_factory):
    return refresh_encounters(raw, str(tmp_path_factory.mktemp("state"))).collect()


@pytest.mark.parametrize("table", ["changes", "finished"])
def test_a_run_that_was_cut_off_is_repeated(spark, raw, changes, scratch_dir, monkeypatch, table):
    refresh_encounters(raw.where(F.col("received_at") < "2021-12-07"), scratch_dir)
    with monkeypatch.context() as patch:
        def stop(*args):
            raise KeyboardInterrupt

        write = encounter_refresh._write
        patch.setattr(encounter_refresh, "_write", lambda df, state, name: stop() if name == table else write(df, state, name))
        patch.setattr(encounter_refresh, "append_table", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh_encounters(raw, scratch_dir)
    for _ in range(2):
        assert sorted(map(str, refresh_encounters(raw, scratch_dir).collect())) == sorted(map(str, changes))


def test_no_reports_give_no_changes(spark, scratch_dir):
    assert refresh_encounters(reports(spark, []), scratch_dir).collect() == []
