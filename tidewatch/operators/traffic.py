"""Traffic statistics: density grid, hourly counts, speed profiles, vessel profiles and daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import Period
from tidewatch.functions.geo import degree_cell, haversine_km
from tidewatch.functions.timecols import utc_day, utc_floor
from tidewatch.operators.ranks import values_at_ranks
from tidewatch.operators.sequence import add_neighbours


def traffic_density_grid(clean: DataFrame) -> DataFrame:
    """Cleaned points, vessels and mean speed per 0.1 degree cell and UTC hour."""
    cells = clean.withColumns({
        "cell_lat": degree_cell("latitude", 10), "cell_lon": degree_cell("longitude", 10),
        "hour": utc_floor("timestamp", 3600),
    })
    return cells.groupBy("cell_lat", "cell_lon", "hour").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("mmsi").alias("vessels"),
        F.avg("sog").alias("avg_sog"),
    )


def period_hours(spark, period: Period) -> DataFrame:
    """Every UTC hour that starts inside the period (a generated range, not data)."""
    first = -(-period.start_micros // 3_600_000_000)
    last = -(-period.end_micros // 3_600_000_000)
    return spark.range(first, last).select(F.timestamp_seconds(F.col("id") * 3600).alias("hour"))


def hourly_area_traffic(area_rows: DataFrame, clean: DataFrame, period: Period) -> DataFrame:
    """Per UTC hour of the period: area reports and vessels, moving points and vessels; empty hours give 0."""
    raw = area_rows.groupBy(utc_floor("timestamp", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("mmsi").alias("vessels")
    )
    moving = clean.groupBy(utc_floor("timestamp", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("moving_points"), F.count_distinct("mmsi").alias("moving_vessels")
    )
    hours = period_hours(area_rows.sparkSession, period)
    out = hours.join(raw, "hour", "left").join(moving, "hour", "left")
    return out.select(
        "hour", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("reports", "vessels", "moving_points", "moving_vessels")]
    )


def _mode(df: DataFrame, value: Column, out: str) -> DataFrame:
    """Per mmsi, the value in most rows; ties to the later latest row, then the smaller text."""
    counted = df.select("mmsi", "timestamp", value.alias("_v")).where(
        F.col("_v").isNotNull() & (F.col("_v") != "")
    ).groupBy("mmsi", "_v").agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_last"))
    best = F.min(F.struct((-F.col("_n")).alias("a"), (-F.unix_micros("_last")).alias("b"), F.col("_v").alias("v")))
    return counted.groupBy("mmsi").agg(best.v.alias(out))


def vessel_static_profile(typed_with_class: DataFrame) -> DataFrame:
    """One profile per vessel id: usual name, ship type and transponder class, first and last report.

    Each usual value is a per-(vessel, value) count followed by a per-vessel
    pick, so every step is an aggregation that combines map-side.
    """
    rows = typed_with_class.where(F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull())
    name = F.upper(F.trim("vessel_name"))
    base = rows.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(F.when(name != "", name)).alias("n_names"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    names = _mode(rows, name, "name")
    types = _mode(rows, F.trim("ship_type"), "ship_type")
    classes = _mode(rows, F.trim("mobile_type"), "mobile_type")
    out = base.join(names, "mmsi", "left").join(types, "mmsi", "left").join(classes, "mmsi", "left")
    return out.select("mmsi", "reports", "name", "n_names", "ship_type", "mobile_type", "first_seen", "last_seen")


def speed_profile_by_ship_type(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Exact speed distribution of moving vessels per ship type.

    Percentiles are the values at ranks ceil(0.5 n) and ceil(0.9 n), found
    from histograms of the speed values rather than a sort of each type.
    """
    typed = _with_profile_type(clean, profiles)
    base = typed.groupBy("ship_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("mmsi").alias("vessels"),
        F.avg("sog").alias("mean_sog"), F.max("sog").alias("max_sog"),
    )
    q = values_at_ranks(typed, ["ship_type"], "sog", {"p50_sog": (1, 2), "p90_sog": (9, 10)})
    return base.join(q, "ship_type").select("ship_type", "n", "vessels", "mean_sog", "p50_sog", "p90_sog", "max_sog")


def _with_profile_type(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    types = profiles.select("mmsi", F.col("ship_type").alias("_pt"))
    return (
        clean.where(F.col("sog").isNotNull())
        .select("mmsi", "sog")
        .join(types, "mmsi", "left")
        .select("mmsi", "sog", F.coalesce("_pt", F.lit("Unknown")).alias("ship_type"))
    )


def approx_speed_quantiles(clean: DataFrame, profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based speed quantiles per ship type; rank error at most n / accuracy."""
    typed = _with_profile_type(clean, profiles)
    agg = typed.groupBy("ship_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("ship_type", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(("p50_sog", "p90_sog", "p99_sog"))])


def vessel_identity_changes(typed: DataFrame, period: Period) -> DataFrame:
    """Vessels reporting under two or more names in the period, with the names and first and last one."""
    from tidewatch.operators.tracks import in_period

    name = F.upper(F.trim("vessel_name"))
    rows = typed.where(in_period(period) & F.col("mmsi").isNotNull()).withColumn("_name", name).where(
        F.col("_name").isNotNull() & (F.col("_name") != "")
    )
    agg = rows.groupBy("mmsi").agg(
        F.sort_array(F.collect_set("_name")).alias("names"),
        F.count_distinct("vessel_name").alias("raw_variants"),
        F.min(F.struct("timestamp", "line_id", "_name")).alias("_first"),
        F.max(F.struct("timestamp", (-F.col("line_id")).alias("l"), "_name")).alias("_last"),
        F.count(F.lit(1)).alias("n_reports"),
    )
    return agg.where(F.size("names") >= 2).select(
        "mmsi", "names", "raw_variants",
        F.col("_first._name").alias("first_name"), F.col("_last._name").alias("last_name"), "n_reports",
    )


def vessel_daily_summary(area_rows: DataFrame, clean: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """Per vessel and UTC day in the area: raw reports, cleaned points, distance and speeds."""
    raw = area_rows.groupBy("mmsi", utc_day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("raw_reports"))
    seq = add_neighbours(
        clean.select("mmsi", "timestamp", "latitude", "longitude", "sog"),
        ["mmsi"], ["timestamp", "latitude", "longitude"],
        previous={"_pts": "timestamp", "_plat": "latitude", "_plon": "longitude"}, chunk_s=chunk_s,
    )
    seq = seq.withColumn("day", utc_day("timestamp"))
    step = F.when(
        F.col("_pts").isNotNull() & (utc_day("_pts") == F.col("day")),
        haversine_km("latitude", "longitude", "_plat", "_plon"),
    )
    moving = seq.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("clean_points"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"),
        F.avg("sog").alias("avg_sog"), F.max("sog").alias("max_sog"),
    )
    out = raw.join(moving, ["mmsi", "day"], "left")
    return out.select(
        "mmsi", "day", "raw_reports",
        F.coalesce("clean_points", F.lit(0)).cast("bigint").alias("clean_points"),
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"), "avg_sog", "max_sog",
    )
