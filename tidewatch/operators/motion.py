"""Motion analyses on cleaned tracks: interpolated closest approach, anomaly scores, anchorages."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import KM_PER_DEG_LAT, KM_PER_DEG_LON_EQUATOR, KM_PER_NAUTICAL_MILE, EncounterSearch
from tidewatch.functions.geo import degree_cell, haversine_km
from tidewatch.functions.timecols import utc_floor
from tidewatch.operators.graph import connected_components
from tidewatch.operators.proximity import encounter_pairs
from tidewatch.operators.sequence import add_neighbours


def cpa_interpolated(clean: DataFrame, search: EncounterSearch, radius_m: float = 1000.0,
                     max_span_s: int = 300) -> DataFrame:
    """Closest point of approach per vessel pair, between linearly interpolated tracks.

    Tracks are resampled to full minutes by interpolation (gaps up to
    ``max_span_s``). Over a minute both vessels move linearly in a local
    flat frame, so their closest moment has a closed form. It lies at most
    30 seconds from the middle of the minute, so the grid join looks there
    for vessels within ``radius_m`` and the way that two vessels at the
    highest speed of cleaned tracks close in that time: fast crossings are
    found too. One row per vessel pair that comes within ``radius_m``: the
    closest moment, its distance and place, and in how many minutes the
    pair was so close.
    """
    from tidewatch.operators.segments import resampled_tracks

    minutes = resampled_tracks(clean, max_span_s=max_span_s, chunk_s=search.layout.chunk_s)
    nxt = minutes.select(
        "mmsi", (F.col("minute") - F.expr("INTERVAL 60 SECONDS")).alias("minute"),
        F.col("latitude").alias("_nlat"), F.col("longitude").alias("_nlon"),
    )
    moving = minutes.join(nxt, ["mmsi", "minute"]).select(
        "mmsi", F.lit(None).cast("string").alias("vessel_name"), F.col("minute").alias("timestamp"),
        ((F.col("latitude") + F.col("_nlat")) / 2).alias("latitude"), ((F.col("longitude") + F.col("_nlon")) / 2).alias("longitude"),
        "sog", F.lit(None).cast("double").alias("cog"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "_nlat", "_nlon",
    )
    closing_m = 2 * search.cleaning.max_implied_sog_kn * KM_PER_NAUTICAL_MILE * 1000.0 * 30 / 3600
    rules = replace(search.proximity, max_separation_m=radius_m + closing_m, max_time_gap_s=0)
    cand = encounter_pairs(moving, search.area, rules, carry=("_lat", "_lon", "_nlat", "_nlon"))
    kx = KM_PER_DEG_LON_EQUATOR * math.cos(math.radians(search.area.centre_lat)) * 1000.0
    ky = KM_PER_DEG_LAT * 1000.0
    # Relative position (metres) at the minute and one minute later.
    dx0 = (F.col("_lon_b") - F.col("_lon_a")) * kx
    dy0 = (F.col("_lat_b") - F.col("_lat_a")) * ky
    dx1 = (F.col("_nlon_b") - F.col("_nlon_a")) * kx
    dy1 = (F.col("_nlat_b") - F.col("_nlat_a")) * ky
    vx, vy = dx1 - dx0, dy1 - dy0
    vv = vx * vx + vy * vy
    f = F.when(vv > 0, F.least(F.greatest(-(dx0 * vx + dy0 * vy) / vv, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))

    def at(side: str, lat_or_lon: str) -> Column:
        now, later = F.col(f"_{lat_or_lon}_{side}"), F.col(f"_n{lat_or_lon}_{side}")
        return now + f * (later - now)

    closest = cand.select(
        "mmsi_a", "mmsi_b",
        (F.unix_seconds("ts_a") + f * 60.0).alias("t"),
        at("a", "lat").alias("la"), at("a", "lon").alias("oa"), at("b", "lat").alias("lb"), at("b", "lon").alias("ob"),
    ).withColumn("d", haversine_km("la", "oa", "lb", "ob") * 1000.0).where(F.col("d") <= radius_m)
    best = closest.groupBy("mmsi_a", "mmsi_b").agg(
        F.min(F.struct("d", "t", "la", "oa", "lb", "ob")).alias("b"), F.count(F.lit(1)).alias("minutes_compared")
    )
    return best.select(
        "mmsi_a", "mmsi_b",
        F.timestamp_micros((F.col("b.t") * 1e6).cast("long")).alias("cpa_timestamp"),
        F.col("b.d").alias("cpa_distance_m"),
        ((F.col("b.la") + F.col("b.lb")) / 2).alias("cpa_latitude"),
        ((F.col("b.oa") + F.col("b.ob")) / 2).alias("cpa_longitude"),
        "minutes_compared",
    )


def track_anomaly_scores(clean: DataFrame, min_neighbours: int = 5, least_spread_kn: float = 0.1) -> DataFrame:
    """How unusual each cleaned point's motion is against traffic in its 0.01 degree cell and hour.

    ``sog_z`` is the point's speed against the mean and spread of the other
    points in its cell-hour; ``speed_mismatch_kn`` is the gap between the
    reported speed and the speed implied by the step from the previous
    point. ``score`` is the larger of |sog_z| and mismatch / 5 kn; cells with
    fewer than ``min_neighbours`` other points give no z value. Speeds are
    reported in steps of ``least_spread_kn``, so no spread counts as smaller.
    """
    keyed = clean.withColumns({
        "cell_lat": degree_cell("latitude", 100), "cell_lon": degree_cell("longitude", 100),
        "hour": utc_floor("timestamp", 3600),
    })
    stats = keyed.groupBy("cell_lat", "cell_lon", "hour").agg(
        F.count("sog").alias("_n"), F.avg("sog").alias("_mean"), F.var_pop("sog").alias("_var")
    )
    joined = keyed.join(stats, ["cell_lat", "cell_lon", "hour"])
    # Leave the point itself out of its neighbourhood's statistics.
    others = F.col("_n") - 1
    mean = F.col("_mean") - F.try_divide(F.col("sog") - F.col("_mean"), others)
    variance = F.try_divide(F.col("_var") * F.col("_n") - (F.col("sog") - F.col("_mean")) * (F.col("sog") - mean), others)
    spread = F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), F.lit(least_spread_kn))
    z = F.when(others >= min_neighbours, (F.col("sog") - mean) / spread)
    mismatch = F.abs(F.col("sog") - F.col("implied_sog"))
    scored = joined.select("line_id", "mmsi", "timestamp", z.alias("sog_z"), mismatch.alias("speed_mismatch_kn"))
    score = F.greatest(F.abs(F.coalesce("sog_z", F.lit(0.0))), F.coalesce(F.col("speed_mismatch_kn") / 5.0, F.lit(0.0)))
    return scored.withColumn("score", score)


def anchorage_reports(positions: DataFrame, cell_deg: float = 0.005, min_reports: int = 20,
                      min_vessels: int = 2, max_sog: float = 0.5) -> DataFrame:
    """Stationary reports in ports and anchorages, each with its ``cluster`` of connected dense cells.

    Stationary reports (status anchored or moored, or speed below
    ``max_sog``) are counted per grid cell; cells with enough reports and
    vessels are dense, and touching dense cells (8-neighbourhood) form one
    cluster, found with connected components. Reports elsewhere are left out.
    """
    nav = F.lower(F.coalesce("nav_status", F.lit("")))
    still = nav.contains("anchor") | nav.contains("moored") | (F.col("sog") < max_sog)
    per = int(round(1 / cell_deg))
    rows = positions.where(still).withColumns({
        "cy": F.floor(F.col("latitude") * per).cast("long"), "cx": F.floor(F.col("longitude") * per).cast("long"),
    })
    cells = rows.groupBy("cy", "cx").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("mmsi").alias("v"),
    ).where((F.col("n") >= min_reports) & (F.col("v") >= min_vessels))
    cells = cells.withColumn("cell", F.col("cy") * F.lit(1 << 32) + F.col("cx"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) > (0, 0)])
    probes = cells.select("cell", "cy", "cx", F.inline(offsets)).select(
        F.col("cell").alias("a"), ((F.col("cy") + F.col("dy")) * F.lit(1 << 32) + F.col("cx") + F.col("dx")).alias("b")
    )
    links = probes.join(cells.select(F.col("cell").alias("b")), "b").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = connected_components(links, "src", "dst")
    # A dense cell with no dense neighbour is a cluster of its own.
    labelled = cells.join(labels.withColumnRenamed("id", "cell"), "cell", "left").withColumn(
        "cluster", F.coalesce("label", "cell")
    )
    return rows.join(labelled.select("cy", "cx", "cluster"), ["cy", "cx"])


def anchorage_clusters(positions: DataFrame) -> DataFrame:
    """Ports and anchorages, see :func:`anchorage_reports`: centre, extent, reports, vessels and dense cells of each."""
    return anchorage_reports(positions).groupBy("cluster").agg(
        F.avg("latitude").alias("centre_latitude"), F.avg("longitude").alias("centre_longitude"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
        F.count(F.lit(1)).alias("reports"), F.count_distinct("mmsi").alias("vessels"),
        F.count_distinct("cy", "cx").alias("cells"),
    ).withColumnRenamed("cluster", "cluster_id")


def port_to_port_voyages(calls: DataFrame, max_sog_kn: float, chunk_s: int = 3600) -> DataFrame:
    """Voyages between ports and anchorages, from each vessel's stationary reports there (``calls``, with their ``cluster``).

    A vessel sails when two of its consecutive reports, by time and then
    line, lie in different clusters. Faster changes than ``max_sog_kn`` in a
    straight line, and changes within no time, are position errors and no
    voyages. A vessel that leaves and comes back without a call elsewhere
    makes none. Tracks are cut into chunks of time, so that a ferry with a
    large share of all reports spreads over many tasks.
    """
    earlier = {"_ts": "timestamp", "_cluster": "cluster", "_lat": "latitude", "_lon": "longitude"}
    calls = calls.select("mmsi", "timestamp", "line_id", "latitude", "longitude", "cluster")
    moves = add_neighbours(calls, ["mmsi"], ["timestamp", "line_id"], previous=earlier, chunk_s=chunk_s)
    micros = F.unix_micros("timestamp") - F.unix_micros("_ts")
    moves = moves.where((F.col("cluster") != F.col("_cluster")) & (micros > 0))
    moves = moves.withColumn("direct_km", haversine_km("_lat", "_lon", "latitude", "longitude"))
    knots = F.col("direct_km") / (micros / 3_600_000_000) / KM_PER_NAUTICAL_MILE
    return moves.where(knots <= max_sog_kn).select(
        "mmsi", F.col("_ts").alias("departure_ts"), F.col("_cluster").alias("origin_cluster"),
        F.col("timestamp").alias("arrival_ts"), F.col("cluster").alias("destination_cluster"),
        F.floor(micros / 1_000_000).cast("bigint").alias("duration_s"), "direct_km",
    )
