"""Track structure: silences, voyage segments and minute resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import haversine_km
from tidewatch.operators.sequence import add_neighbours, running_count

ORDER = ["timestamp", "latitude", "longitude"]


def _with_previous(clean: DataFrame, chunk_s: int) -> DataFrame:
    return add_neighbours(
        clean, ["mmsi"], ORDER,
        previous={"_pts": "timestamp", "_plat": "latitude", "_plon": "longitude"},
        chunk_s=chunk_s,
    )


def reporting_gaps(clean: DataFrame, max_silence_s: int = 1800, chunk_s: int = 3600) -> DataFrame:
    """Consecutive cleaned points of one vessel more than ``max_silence_s`` apart."""
    seq = _with_previous(clean.select("mmsi", *ORDER), chunk_s)
    gap = F.unix_seconds("timestamp") - F.unix_seconds("_pts")
    return seq.where(F.col("_pts").isNotNull() & (gap > max_silence_s)).select(
        "mmsi",
        F.col("_pts").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        gap.cast("bigint").alias("gap_seconds"),
        F.col("_plat").alias("start_latitude"), F.col("_plon").alias("start_longitude"),
        F.col("latitude").alias("end_latitude"), F.col("longitude").alias("end_longitude"),
        haversine_km("_plat", "_plon", "latitude", "longitude").alias("gap_km"),
    )


def voyage_segments(clean: DataFrame, max_silence_s: int = 1800, chunk_s: int = 3600) -> DataFrame:
    """Each vessel's track split at silences longer than ``max_silence_s``, with length and duration."""
    seq = _with_previous(clean.select("mmsi", *ORDER, "sog", "vessel_name"), chunk_s)
    gap = F.unix_seconds("timestamp") - F.unix_seconds("_pts")
    seq = seq.withColumn("_new", F.col("_pts").isNull() | (gap > max_silence_s))
    seq = running_count(seq, ["mmsi"], ORDER, "_new", "segment_no", chunk_s)
    step = F.when(~F.col("_new"), haversine_km("_plat", "_plon", "latitude", "longitude"))
    named = F.when(F.col("vessel_name").isNotNull() & (F.col("vessel_name") != ""),
                   F.struct("timestamp", "vessel_name"))
    agg = seq.groupBy("mmsi", "segment_no").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"),
        F.max("sog").alias("max_sog"),
        F.max(named).alias("_name"),
    )
    return agg.select(
        "mmsi", F.col("segment_no").cast("int"), "start_ts", "end_ts", "n_points", "distance_km",
        (F.unix_seconds("end_ts") - F.unix_seconds("start_ts")).cast("bigint").alias("duration_s"),
        "max_sog", F.col("_name.vessel_name").alias("vessel_name"),
    )


def resampled_tracks(clean: DataFrame, max_span_s: int = 300, step_s: int = 60, chunk_s: int = 3600) -> DataFrame:
    """Each vessel's track at full minutes, interpolated between the nearest reports around each minute.

    A report exactly on a minute gives that minute its own values; minutes
    strictly between two consecutive reports at most ``max_span_s`` apart
    are interpolated linearly (speed only when both speeds are known).
    """
    seq = add_neighbours(
        clean.select("mmsi", *ORDER, "sog"), ["mmsi"], ORDER, previous={},
        following={"_nts": "timestamp", "_nlat": "latitude", "_nlon": "longitude", "_nsog": "sog"},
        chunk_s=chunk_s,
    )
    t = F.unix_seconds("timestamp")
    exact = seq.where((F.unix_micros("timestamp") % F.lit(step_s * 1_000_000)) == 0).select(
        "mmsi", F.col("timestamp").alias("minute"), "latitude", "longitude", "sog"
    )
    tn = F.unix_seconds("_nts")
    spans = seq.where(F.col("_nts").isNotNull() & (tn - t <= max_span_s) & (tn > t))
    first_minute = (F.floor(t / step_s) + 1) * step_s
    last_minute = (F.ceil(tn / step_s) - 1) * step_s
    spans = spans.where(first_minute <= last_minute).withColumn(
        "_m", F.explode(F.sequence(first_minute, last_minute, F.lit(step_s).cast("bigint")))
    )
    f = (F.col("_m") - t) / (tn - t)
    between = spans.select(
        "mmsi", F.timestamp_seconds("_m").alias("minute"),
        (F.col("latitude") + f * (F.col("_nlat") - F.col("latitude"))).alias("latitude"),
        (F.col("longitude") + f * (F.col("_nlon") - F.col("longitude"))).alias("longitude"),
        F.when(F.col("sog").isNotNull() & F.col("_nsog").isNotNull(),
               F.col("sog") + f * (F.col("_nsog") - F.col("sog"))).alias("sog"),
    )
    return exact.unionByName(between)
