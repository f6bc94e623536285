"""Jobs that write: a second run replaces the first, and a load that was cut off is repeated once. All reports are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from made_up import line, reports
from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.operators import store
from tidewatch.plans import jobs

START = datetime(2021, 12, 5, tzinfo=timezone.utc)


def files(spark, names: str):
    """Two good lines, one of another year and one without a readable time for each file."""
    lines = []
    for file in names:
        for n, year in enumerate((2021, 2021, 2020, 2021)):
            row = line(10 * ord(file) + n, 219000001 + n, START.replace(year=year), 55, 14, START, source_file=file)
            lines.append(row | {"timestamp_text": "?"} if n == 3 else row)
    return reports(spark, lines)


def log(spark, rows=()):
    return spark.createDataFrame([(f, a, s, 4, START, None) for f, a, s in rows], store.LOG_SCHEMA)


def loaded(spark, folder: str) -> list:
    return sorted((r.source_file, r.line_id) for r in spark.read.schema(store.INGEST_SCHEMA).parquet(f"{folder}/positions").collect())


def test_files_are_loaded_once(spark, scratch_dir):
    old = log(spark, [("a", 1, "committed"), ("b", 1, "committed"), ("b", 2, "failed"), ("c", 1, "started")])
    first = store.incremental_file_load(files(spark, "abcd"), old, S.period, scratch_dir).orderBy("source_file").collect()
    assert [(r.source_file, r.attempt, r.status, r.rows_read) for r in first] == [("b", 3, "committed", 4), ("c", 2, "committed", 4), ("d", 1, "committed", 4)]
    assert store.incremental_file_load(files(spark, "abcd"), old, S.period, scratch_dir).count() == 0
    assert [r.source_file for r in store.incremental_file_load(files(spark, "abcde"), old, S.period, scratch_dir).collect()] == ["e"]
    assert loaded(spark, scratch_dir) == [(f, 10 * ord(f) + n) for f in "bcde" for n in (0, 1)]
    assert spark.read.parquet(f"{scratch_dir}/unreadable").count() == 4


def test_a_load_that_was_cut_off_is_repeated(spark, scratch_dir, monkeypatch):
    write = store.write_ingest

    def stop_halfway(raw, period, output):
        write(raw.where("source_file = 'a'"), period, output)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "write_ingest", stop_halfway)
        with pytest.raises(KeyboardInterrupt):
            store.incremental_file_load(files(spark, "ab"), log(spark), S.period, scratch_dir)
    again = store.incremental_file_load(files(spark, "ab"), log(spark), S.period, scratch_dir)
    assert sorted((r.source_file, r.attempt) for r in again.collect()) == [("a", 2), ("b", 2)]
    assert loaded(spark, scratch_dir) == [(f, 10 * ord(f) + n) for f in "ab" for n in (0, 1)]


def test_a_period_without_rows(spark, scratch_dir):
    assert store.write_ingest(files(spark, "a").where("line_id % 10 = 2"), S.period, scratch_dir).count() == 0


def test_the_store_is_merged_in_place(spark, scratch_dir):
    old = [line(1, 219000001, START, 55, 14, vessel_name="old"), line(2, 219000002, START, 55, 14, vessel_name="stays")]
    new = [
        line(3, 219000001, START, 56, 14, START + timedelta(hours=2), vessel_name="latest"), line(4, 219000001, START, 57, 14, START + timedelta(hours=1)),
        line(5, 219000003, START, 91, 14), line(6, 219000003, START, 55, 14, vessel_name=None),
    ]
    empty = "mmsi bigint, timestamp timestamp, latitude double, longitude double, nav_status string, sog double, cog double, heading double, " \
        "vessel_name string, ship_type string, source_file string, loaded_at timestamp"
    path = f"{scratch_dir}/store"
    spark.createDataFrame([], empty).write.parquet(path)
    for batch in (old, new, new):
        store.position_store_upsert(path, reports(spark, batch))
    found = spark.read.parquet(path).orderBy("mmsi").collect()
    assert [(r.mmsi, r.latitude, r.vessel_name) for r in found] == [(219000001, 56.0, "latest"), (219000002, 55.0, "stays"), (219000003, 55.0, None)]


@pytest.mark.parametrize("job", [
    jobs.ais_csv_ingest, jobs.quarantine_bad_reports, jobs.cleaning_rejections, jobs.ranked_candidates, jobs.selected_trajectory, jobs.event_summary,
    jobs.position_store_upsert,
])
def test_a_second_run_replaces_the_first(spark, data_dir, scratch_dir, job):
    folder, runs = os.path.join(data_dir, "sf0.001"), []
    for _ in range(2):
        rows = job(spark, folder, f"{scratch_dir}/out").count()
        if job in (jobs.ranked_candidates, jobs.selected_trajectory):
            written = spark.read.option("header", True).csv(f"{scratch_dir}/out")
        elif job == jobs.event_summary:
            written = spark.read.json(f"{scratch_dir}/out")
        else:
            written = spark.read.parquet(f"{scratch_dir}/out" + ("/positions" if job == jobs.ais_csv_ingest else ""))
        runs.append((rows, written.count()))
    assert runs[0] == runs[1] and runs[0][0] == runs[0][1] > 0
