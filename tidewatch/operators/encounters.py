"""Summaries of encounter pairs: per vessel pair, per vessel, per day, per cell, per ship type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import EncounterSearch
from tidewatch.functions.geo import degree_cell
from tidewatch.functions.timecols import utc_day
from tidewatch.operators.proximity import encounter_pairs
from tidewatch.operators.ranks import values_at_ranks
from tidewatch.operators.sequence import add_neighbours, running_count
from tidewatch.operators.support import pair_support


def vessel_pair_closest_approach(pairs: DataFrame) -> DataFrame:
    """Per vessel pair: report pairs, first and last event, and the closest report pair."""
    closest = F.min(F.struct(
        "separation_m", "time_gap_seconds", "event_timestamp", "ts_a", "ts_b", "event_latitude", "event_longitude"
    ))
    agg = pairs.groupBy("mmsi_a", "mmsi_b").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        closest.alias("c"),
    )
    return agg.select(
        "mmsi_a", "mmsi_b", "n_pairs", "first_event", "last_event",
        F.col("c.separation_m").alias("min_separation_m"),
        F.col("c.event_timestamp").alias("closest_event_timestamp"),
        F.col("c.time_gap_seconds").alias("closest_time_gap_seconds"),
        F.col("c.event_latitude").alias("closest_latitude"),
        F.col("c.event_longitude").alias("closest_longitude"),
    )


def _episodes(pairs: DataFrame, gap_s: int, chunk_s: int) -> DataFrame:
    """One row per episode, with its closest report pair as ``c``."""
    keys = ["mmsi_a", "mmsi_b"]
    order = ["event_timestamp", "ts_a", "ts_b"]
    seq = add_neighbours(pairs, keys, order, previous={"_prev_event": "event_timestamp"}, chunk_s=chunk_s)
    gap = F.unix_micros("event_timestamp") - F.unix_micros("_prev_event")
    seq = seq.withColumn("_new", F.col("_prev_event").isNull() | (gap > F.lit(gap_s * 1_000_000)))
    seq = running_count(seq, keys, order, "_new", "episode_no", chunk_s)
    closest = F.min(F.struct("separation_m", "time_gap_seconds", "event_timestamp", "ts_a", "ts_b",
                             "event_latitude", "event_longitude"))
    return seq.groupBy(*keys, F.col("episode_no").cast("int").alias("episode_no")).agg(
        F.min("event_timestamp").alias("start_ts"), F.max("event_timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("n_pairs"), closest.alias("c"),
    )


def encounter_episodes(pairs: DataFrame, gap_s: int = 600, chunk_s: int = 3600) -> DataFrame:
    """Runs of a vessel pair's close report pairs, split where events are more than ``gap_s`` apart."""
    return _episodes(pairs, gap_s, chunk_s).select(
        "mmsi_a", "mmsi_b", "episode_no", "start_ts", "end_ts", "n_pairs",
        F.col("c.separation_m").alias("min_separation_m"),
        F.col("c.event_latitude").alias("closest_latitude"),
        F.col("c.event_longitude").alias("closest_longitude"),
    )


def encounter_time_series(episodes: DataFrame) -> DataFrame:
    """Per vessel pair and UTC day on which an episode starts: its encounters, and how long after the day before they met last.

    An episode that runs past midnight belongs to the day of its start.
    """
    days = episodes.groupBy("mmsi_a", "mmsi_b", utc_day("start_ts").alias("day")).agg(
        F.count_if(F.lit(True)).alias("encounters"), F.sum("n_pairs").alias("report_pairs"),
        F.min("min_separation_m").alias("min_separation_m"), F.min("start_ts").alias("first_start"),
    )
    # At most one row a day and pair.
    pair = Window.partitionBy("mmsi_a", "mmsi_b").orderBy("day")
    return days.withColumns({
        "meeting_day_no": F.row_number().over(pair).cast("bigint"),
        "days_since_previous": F.date_diff("day", F.lag("day").over(pair)).cast("bigint"),
    })


def episode_moments(pairs: DataFrame, gap_s: int = 600, chunk_s: int = 3600) -> DataFrame:
    """Each episode's closest moment: the later of the two reports of its closest pair."""
    return _episodes(pairs, gap_s, chunk_s).select(
        "mmsi_a", "mmsi_b", "episode_no", F.greatest("c.ts_a", "c.ts_b").alias("closest_ts"), F.col("c.separation_m").alias("min_separation_m")
    )


def nearest_encounter_per_vessel(pairs: DataFrame) -> DataFrame:
    """For each vessel in any pair, its closest other vessel and how many others it met."""
    both = pairs.select(
        F.inline(F.array(
            F.struct(F.col("mmsi_a").alias("mmsi"), F.col("mmsi_b").alias("other_mmsi")),
            F.struct(F.col("mmsi_b").alias("mmsi"), F.col("mmsi_a").alias("other_mmsi")),
        )),
        "separation_m", "time_gap_seconds", "event_timestamp",
    )
    agg = both.groupBy("mmsi").agg(
        F.min(F.struct("separation_m", "time_gap_seconds", "event_timestamp", "other_mmsi")).alias("b"),
        F.count_distinct("other_mmsi").alias("n_others"),
    )
    return agg.select(
        "mmsi", F.col("b.other_mmsi").alias("other_mmsi"), F.col("b.separation_m").alias("separation_m"),
        F.col("b.time_gap_seconds").alias("time_gap_seconds"), F.col("b.event_timestamp").alias("event_timestamp"),
        "n_others",
    )


def daily_encounter_summary(pairs: DataFrame, max_separation_m: float) -> DataFrame:
    """Per UTC day: report pairs, vessel pairs, vessels, closest and lower-median separation."""
    days = pairs.withColumn("day", utc_day("event_timestamp"))
    vessels = days.select("day", F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi")).groupBy("day").agg(
        F.count_distinct("mmsi").alias("vessels")
    )
    base = days.groupBy("day").agg(
        F.count(F.lit(1)).alias("report_pairs"),
        F.count_distinct("mmsi_a", "mmsi_b").alias("vessel_pairs"),
        F.min("separation_m").alias("min_separation_m"),
    )
    bucket = F.floor(F.col("separation_m") / F.lit(max_separation_m / 65536.0))
    median = values_at_ranks(days, ["day"], "separation_m", {"median_separation_m": (1, 2)}, bucket)
    return base.join(vessels, "day").join(median, "day").select(
        "day", "report_pairs", "vessel_pairs", "vessels", "min_separation_m", "median_separation_m"
    )


def encounter_hotspots(pairs: DataFrame) -> DataFrame:
    """Report pairs and vessel pairs per 0.01 degree cell of the event position."""
    cells = pairs.withColumns({
        "cell_lat": degree_cell("event_latitude", 100), "cell_lon": degree_cell("event_longitude", 100),
    })
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("report_pairs"),
        F.count_distinct("mmsi_a", "mmsi_b").alias("vessel_pairs"),
        F.min("separation_m").alias("min_separation_m"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )


def encounter_type_matrix(closest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Close vessel pairs counted by the (unordered) ship types of the two vessels."""
    types = profiles.select("mmsi", F.coalesce("ship_type", F.lit("Unknown")).alias("t"))
    ta = types.withColumnRenamed("mmsi", "mmsi_a").withColumnRenamed("t", "t_a")
    tb = types.withColumnRenamed("mmsi", "mmsi_b").withColumnRenamed("t", "t_b")
    joined = closest.join(ta, "mmsi_a", "left").join(tb, "mmsi_b", "left").withColumns({
        "t_a": F.coalesce("t_a", F.lit("Unknown")), "t_b": F.coalesce("t_b", F.lit("Unknown")),
    })
    return joined.groupBy(
        F.least("t_a", "t_b").alias("type_1"), F.greatest("t_a", "t_b").alias("type_2")
    ).agg(
        F.count(F.lit(1)).alias("vessel_pairs"),
        F.sum("n_pairs").cast("bigint").alias("report_pairs"),
        F.min("min_separation_m").alias("min_separation_m"),
    )


# Settings of the sensitivity sweep: separation limits in metres and time tolerances in seconds.
SWEEP_RADII_M = (20.0, 40.0, 80.0, 120.0)
SWEEP_TOLERANCES_S = (15, 30, 45, 60)


def threshold_sweep(clean: DataFrame, search: EncounterSearch,
                    radii: tuple[float, ...] = SWEEP_RADII_M, tolerances: tuple[int, ...] = SWEEP_TOLERANCES_S) -> DataFrame:
    """Pairs, vessel pairs and supported pairs for every (radius, tolerance) setting.

    The widest setting's pairs are found once; support depends only on
    (vessel, event time), so it is computed once too. Each pair is then
    counted under every setting it satisfies.
    """
    from dataclasses import replace

    widest = replace(search.proximity, max_separation_m=max(radii), max_time_gap_s=max(tolerances))
    pairs = encounter_pairs(clean, search.area, widest)
    judged = pair_support(pairs, clean, search.support)
    settings = F.array(*[F.struct(F.lit(float(r)).alias("radius_m"), F.lit(int(t)).cast("bigint").alias("tolerance_s"))
                         for r in radii for t in tolerances])
    spread = judged.select("mmsi_a", "mmsi_b", "separation_m", "time_gap_seconds", "supported", F.inline(settings))
    spread = spread.where(
        (F.col("separation_m") <= F.col("radius_m")) & (F.col("time_gap_seconds") <= F.col("tolerance_s"))
    )
    agg = spread.groupBy("radius_m", "tolerance_s").agg(
        F.count(F.lit(1)).alias("report_pairs"),
        F.count_distinct("mmsi_a", "mmsi_b").alias("vessel_pairs"),
        F.min("separation_m").alias("best_separation_m"),
        F.count_if("supported").alias("supported_pairs"),
        F.min(F.when(F.col("supported"), F.col("separation_m"))).alias("best_supported_m"),
    )
    grid = clean.sparkSession.createDataFrame(
        [(float(r), int(t)) for r in radii for t in tolerances], "radius_m double, tolerance_s bigint"
    )
    out = grid.join(F.broadcast(agg), ["radius_m", "tolerance_s"], "left")
    return out.select(
        "radius_m", "tolerance_s",
        F.coalesce("report_pairs", F.lit(0)).cast("bigint").alias("report_pairs"),
        F.coalesce("vessel_pairs", F.lit(0)).cast("bigint").alias("vessel_pairs"),
        "best_separation_m",
        F.coalesce("supported_pairs", F.lit(0)).cast("bigint").alias("supported_pairs"),
        "best_supported_m",
    )
