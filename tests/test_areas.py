"""One search over many areas gives what a search of each area gives."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.operators.areas import EVENT_COLUMNS, area_stage_counts, multi_area_closest_event
from tidewatch.plans import jobs
from tidewatch.sources.positions import typed_positions
from tidewatch.sources.tables import read_reports

AREAS = "area_id bigint, area_name string, centre_lat double, centre_lon double, radius_nm double, period_start timestamp, period_end timestamp"


def area_table(spark, copies: int):
    """The default area so many times, one far from all ships, and two that cannot be searched."""
    period = (S.period.start, S.period.end)
    rows = [(i, f"copy {i % 7}", S.area.centre_lat, S.area.centre_lon, 50.0, *period) for i in range(copies)]
    rows += [(9001, "far", -30.0, 100.0, 20.0, *period), (9002, "pole", 89.9, 0.0, 50.0, *period), (9003, "back", 55.0, 14.0, 50.0, *period[::-1])]
    return spark.createDataFrame(rows, AREAS)


def test_many_areas_equal_one_search_each(spark, data_dir):
    folder, copies = os.path.join(data_dir, "sf0.001"), 40
    typed, areas = typed_positions(read_reports(spark, folder)), area_table(spark, copies)
    single = jobs.closest_supported_event(spark, folder).select(*EVENT_COLUMNS).first()
    found = multi_area_closest_event(typed, areas, S).orderBy("area_id").collect()
    assert [tuple(r) for r in found] == [(i, *single) for i in range(copies)]

    stages = {r.stage: (r.rows, r.vessels) for r in jobs.stage_counts(spark, folder).collect()}
    counts: dict = {}
    for r in area_stage_counts(typed, areas, S).collect():
        counts.setdefault(r.area_id, {})[r.stage] = (r.rows, r.vessels)
    same = {stage: stages[stage] for stage in ("month", "valid", "area", "moving")}
    assert counts == {i: same for i in range(copies)} | {9001: same | {"area": (0, 0), "moving": (0, 0)}}


def test_the_plan_does_not_grow_with_the_areas(spark, data_dir):
    typed = typed_positions(read_reports(spark, os.path.join(data_dir, "sf0.001")))
    steps = lambda n: len(multi_area_closest_event(typed, area_table(spark, n), S)._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert steps(2) == steps(40)


def test_no_areas(spark, data_dir):
    typed, none = typed_positions(read_reports(spark, os.path.join(data_dir, "sf0.001"))), area_table(spark, 1).where(F.lit(False))
    assert multi_area_closest_event(typed, none, S).count() == area_stage_counts(typed, none, S).count() == 0
