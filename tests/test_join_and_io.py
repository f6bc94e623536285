"""Grid join against brute force, CSV round trips and plan shape.

Positions, ids and names below are made up for the tests.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from tidewatch.plans import jobs
from tidewatch.sources.positions import typed_positions

T0 = datetime(2021, 12, 5, tzinfo=timezone.utc)
POINTS = "mmsi bigint, vessel_name string, timestamp timestamp, latitude double, longitude double, sog double, cog double"


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    a = jobs.all_encounter_pairs(spark, folder)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.all_encounter_pairs(spark, folder)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _write_csv_tree(folder, files):
    for rel, text in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


def test_plans_have_no_cartesian_product_or_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.clean_tracks, jobs.all_encounter_pairs, jobs.closest_supported_event, jobs.all_supported_encounters):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, f"{job.__name__} plans a {bad}"
