"""Continuous jobs over the live report feed.

Each ``start_*`` function takes the raw report stream and the folders for
its outputs and checkpoint, and returns the running query. Outputs are
written per micro-batch into ``batch_id=<n>`` folders that a replayed
batch overwrites, and progress lives in the checkpoint, so a restart
neither loses nor repeats rows.

What a batch must know of earlier ones, it finds in a table that the batch
before it left under the checkpoint: rows of about the last hour. A batch
depends on its lines and that table only, and runs as joins and
aggregations over all vessels at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.config import EncounterSearch
from tidewatch.operators.proximity import encounter_pairs
from tidewatch.operators.store import INGEST_COLUMNS, unreadable_times
from tidewatch.operators.tracks import AREA_COLUMNS, POSITION_KEY, area_extract, deduped_kinematics, in_period, keep_clean
from tidewatch.sources.positions import typed_with_lineage
from tidewatch.streaming.feed import BATCH, on_time, read_batch, read_batches, settled_before, write_batch


# Ingest


def start_position_ingest(raw_stream: DataFrame, search: EncounterSearch, table: str, quarantine: str,
                          checkpoint: str) -> StreamingQuery:
    """Type the feed continuously: rows of the period to ``table``, unreadable times to ``quarantine``."""
    typed = typed_with_lineage(raw_stream)
    raw_cols = raw_stream.select("line_id", "source_file", "timestamp_text")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(in_period(search.period)).select(*INGEST_COLUMNS), table, batch_id)

    def sink_quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch(unreadable_times(batch), quarantine, batch_id)

    q1 = typed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint + "/rows").start()
    q2 = raw_cols.writeStream.foreachBatch(sink_quarantine).option("checkpointLocation", checkpoint + "/quarantine").start()
    return _Both(q1, q2)


class _Both:
    """Two streaming queries over one feed, run and stopped together."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def processAllAvailable(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def exception(self):
        for q in self.queries:
            if q.exception() is not None:
                return q.exception()
        return None


# Dedupe

DEDUPE_COLUMNS = ("line_id", "received_at", "timestamp", "mmsi", "latitude", "longitude", "sog", "nav_status")
DEDUPE_SCHEMA = ("line_id long, received_at timestamp, timestamp timestamp, mmsi long, latitude double, "
                 "longitude double, sog double, nav_status string")
SEEN_SCHEMA = "mmsi long, timestamp timestamp, latitude double, longitude double"


def first_arrivals(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Of ``rows`` equal in vessel, time and position the first to arrive, unless ``seen`` has that position."""
    line = F.struct("received_at", "line_id", *(c for c in DEDUPE_COLUMNS if c not in ("received_at", "line_id")))
    both = rows.select(*POSITION_KEY, line.alias("line")).unionByName(seen.select(*POSITION_KEY), allowMissingColumns=True)
    groups = both.groupBy(*POSITION_KEY).agg(F.min("line").alias("line"), F.bool_or(F.col("line").isNull()).alias("known"))
    return groups.where(~F.col("known")).select(*(F.col(f"line.{c}").alias(c) for c in DEDUPE_COLUMNS))


def start_dedupe(raw_stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """First arrivals of each (mmsi, timestamp, latitude, longitude) among on-time reports, into ``table``.

    Kept between batches are the positions of the last hour of report time,
    which is all an on-time copy can repeat.
    """
    spark = raw_stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = read_batch(spark, f"{checkpoint}/seen", batch_id - 1, SEEN_SCHEMA)
        rows = typed_with_lineage(batch).where(on_time() & F.col("mmsi").isNotNull())
        write_batch(first_arrivals(rows, seen), table, batch_id)
        fresh = read_batch(spark, table, batch_id, DEDUPE_SCHEMA).select(*POSITION_KEY)
        write_batch(fresh.unionByName(seen).where(F.col("timestamp") >= settled_before(batch)), f"{checkpoint}/seen", batch_id)

    return raw_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()


# Track cleaning and encounter alerts

CLEAN_STREAM_SCHEMA = (
    "line_id long, timestamp timestamp, mmsi long, latitude double, longitude double, nav_status string, "
    "sog double, cog double, vessel_name string, prev_ts timestamp, dt_prev long, step_km double, "
    "implied_sog double, heading double, ship_type string, distance_to_center_km double"
)
CLEAN_STREAM_COLUMNS = tuple(column.split()[0] for column in CLEAN_STREAM_SCHEMA.split(", "))
TRACK_SCHEMA = (
    "line_id long, timestamp timestamp, mmsi long, latitude double, longitude double, nav_status string, sog double, cog double, "
    "heading double, vessel_name string, ship_type string, distance_to_center_km double, done boolean"
)


def settled_points(rows: DataFrame, settled: Column, search: EncounterSearch) -> DataFrame:
    """Cleaned points among ``rows`` before ``settled``; those already ``done`` only serve as predecessors."""
    points = deduped_kinematics(rows.where(F.col("timestamp") < settled), search.layout.chunk_s)
    return keep_clean(points.where(~F.col("done")), search.cleaning).select(*CLEAN_STREAM_COLUMNS)


def open_tracks(rows: DataFrame, settled: Column) -> DataFrame:
    """What the next batch needs of ``rows``: points that can still get a new predecessor, and each vessel's last one before them."""
    rest = [c for c in AREA_COLUMNS if c not in POSITION_KEY]
    last = rows.where(F.col("timestamp") < settled).groupBy("mmsi").agg(F.max(F.struct("timestamp", "latitude", "longitude", *rest)).alias("last"))
    last = last.select("mmsi", "last.*", F.lit(True).alias("done"))
    return rows.where(F.col("timestamp") >= settled).unionByName(last)


ALERT_COLUMNS = ("mmsi_a", "mmsi_b", "ts_a", "ts_b", "event_timestamp", "event_latitude", "event_longitude",
                 "time_gap_seconds", "separation_m")
POINTS_SCHEMA = CLEAN_STREAM_SCHEMA + f", {BATCH} int"


def start_track_cleaning(raw_stream: DataFrame, search: EncounterSearch, points: str, alerts: str,
                         checkpoint: str) -> StreamingQuery:
    """Clean tracks continuously into ``points``, and raise encounter alerts into ``alerts``.

    A point is written once its predecessor can no longer change: when the
    feed is an hour past it, any later on-time report is newer. Kept between
    batches are the points of the last hour and each vessel's last one before.

    Each batch's new points are paired among themselves and with points of
    earlier batches within the time tolerance (read back from ``points``),
    so every close pair is alerted exactly once: in the batch of its later
    point.
    """
    spark = raw_stream.sparkSession
    tol = search.proximity.max_time_gap_s

    def clean(batch: DataFrame, batch_id: int) -> None:
        settled = settled_before(batch)
        rows = area_extract(typed_with_lineage(batch).where(on_time()), search.area, search.period).withColumn("done", F.lit(False))
        rows = rows.unionByName(read_batch(spark, f"{checkpoint}/open", batch_id - 1, TRACK_SCHEMA)).persist()
        write_batch(settled_points(rows, settled, search), points, batch_id)
        write_batch(open_tracks(rows, settled), f"{checkpoint}/open", batch_id)
        rows.unpersist()

    def sink(batch: DataFrame, batch_id: int) -> None:
        clean(batch, batch_id)
        new = read_batch(spark, points, batch_id, CLEAN_STREAM_SCHEMA)
        bounds = new.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        if bounds.lo is None:
            write_batch(spark.createDataFrame([], _alert_schema()), alerts, batch_id)
            return
        lo = F.lit(bounds.lo) - F.expr(f"INTERVAL {tol} SECONDS")
        hi = F.lit(bounds.hi) + F.expr(f"INTERVAL {tol} SECONDS")
        earlier = read_batches(spark, points, POINTS_SCHEMA).where(
            (F.col(BATCH) < batch_id) & F.col("timestamp").between(lo, hi)
        ).drop(BATCH)
        both = new.withColumn("_new", F.lit(True)).unionByName(earlier.withColumn("_new", F.lit(False)))
        pairs = encounter_pairs(both, search.area, search.proximity, carry=("_new",))
        fresh = pairs.where(F.col("_new_a") | F.col("_new_b")).select(*ALERT_COLUMNS)
        write_batch(fresh, alerts, batch_id)

    return raw_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()


def _alert_schema() -> str:
    return ("mmsi_a long, mmsi_b long, ts_a timestamp, ts_b timestamp, event_timestamp timestamp, "
            "event_latitude double, event_longitude double, time_gap_seconds long, separation_m double")


# Live window counts

WINDOW_S = 600
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, reports long, vessels long"
VESSEL_COUNT_SCHEMA = "start_s long, mmsi long, reports long, final boolean"


def window_totals(vessel_counts: DataFrame) -> DataFrame:
    """Reports and distinct vessels per window, from one row per window and vessel."""
    totals = vessel_counts.groupBy("start_s").agg(F.sum("reports").alias("reports"), F.count_if(F.lit(True)).alias("vessels"))
    return totals.select(
        F.timestamp_seconds("start_s").alias("window_start"),
        F.timestamp_seconds(F.col("start_s") + WINDOW_S).alias("window_end"), "reports", "vessels",
    )


def start_area_counts(raw_stream: DataFrame, search: EncounterSearch, table: str, checkpoint: str) -> StreamingQuery:
    """Live counts of reports and vessels in the area per 10 minutes of report time, each window written to ``table`` once it is final.

    A window can still grow until the feed is an hour past its end. Kept
    between batches is one number per open window and vessel.
    """
    spark = raw_stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = area_extract(typed_with_lineage(batch).where(on_time()), search.area, search.period)
        start = (F.floor(F.unix_seconds("timestamp") / WINDOW_S) * WINDOW_S).alias("start_s")
        known = read_batch(spark, f"{checkpoint}/counts", batch_id - 1, VESSEL_COUNT_SCHEMA).where("not final")
        counts = rows.select(start, "mmsi", F.lit(1).cast("long").alias("reports")).unionByName(known.drop("final"))
        final = F.timestamp_seconds(F.col("start_s") + WINDOW_S) <= settled_before(batch)
        write_batch(counts.groupBy("start_s", "mmsi").agg(F.sum("reports").alias("reports")).withColumn("final", final), f"{checkpoint}/counts", batch_id)
        write_batch(window_totals(read_batch(spark, f"{checkpoint}/counts", batch_id, VESSEL_COUNT_SCHEMA).where("final")), table, batch_id)

    return raw_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()
