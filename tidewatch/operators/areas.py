"""Many search areas: validating the area table, and one search over all of them.

Positions are joined with the areas they lie in, however many there are.
From there on a vessel in an area is a track of its own: its id is the pair
of area and vessel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM, KM_PER_DEG_LAT, KM_PER_DEG_LON_EQUATOR, KM_PER_NAUTICAL_MILE, EncounterSearch
from tidewatch.functions.geo import haversine_km
from tidewatch.functions.timecols import utc_day
from tidewatch.operators.proximity import PAIR_ORDER, pairs_on_grid
from tidewatch.operators.support import pair_support
from tidewatch.operators.tracks import AREA_COLUMNS, deduped_kinematics, is_valid, keep_clean
from tidewatch.sources.sinks import stored

EVENT_COLUMNS = (
    "candidate_id", "mmsi_a", "mmsi_b", "event_timestamp", "event_latitude", "event_longitude", "time_gap_seconds", "separation_m",
    "points_a", "before_a", "after_a", "points_b", "before_b", "after_b",
)


def area_problems(areas: DataFrame) -> DataFrame:
    """Per area row: radius in km, the problems found (in a fixed order) and whether it is usable."""
    r = F.col("radius_nm") * F.lit(KM_PER_NAUTICAL_MILE)
    angle_deg = F.degrees(r / F.lit(EARTH_RADIUS_KM))
    pole = F.abs("centre_lat") + angle_deg >= 90
    half_width = F.degrees(F.asin(F.sin(r / F.lit(EARTH_RADIUS_KM)) / F.cos(F.radians("centre_lat"))))
    antimeridian = ~pole & (F.abs("centre_lon") + half_width > 180)
    norm = F.lower(F.regexp_replace("area_name", r"^\s+|\s+$", ""))
    # The area table is configuration of a few rows, so a window over it is cheap.
    dup = F.count(F.lit(1)).over(Window.partitionBy(norm)) > 1
    problems = F.filter(F.array(
        F.when(F.col("period_end") <= F.col("period_start"), F.lit("bad_period")),
        F.when(F.col("radius_nm") <= 0, F.lit("bad_radius")),
        F.when(pole, F.lit("reaches_pole")),
        F.when(antimeridian, F.lit("crosses_antimeridian")),
        F.when(dup, F.lit("duplicate_name")),
    ), lambda p: p.isNotNull())
    return areas.select(
        "area_id", r.alias("radius_km"), (F.size(problems) == 0).alias("valid"), problems.alias("problems"),
        "centre_lat", "centre_lon", "radius_nm", "period_start", "period_end",
    )


def area_config_validation(areas: DataFrame) -> DataFrame:
    return area_problems(areas).select("area_id", "radius_km", "valid", "problems")


def searchable_areas(areas: DataFrame) -> DataFrame:
    """Areas whose only problem, if any, is a repeated name."""
    usable = area_problems(areas).where(F.forall("problems", lambda p: p == F.lit("duplicate_name")))
    return usable.select("area_id", "centre_lat", "centre_lon", "radius_km", "period_start", "period_end")


def _degrees_high(radius_km):
    return F.degrees(radius_km / F.lit(EARTH_RADIUS_KM))


def positions_in_areas(typed: DataFrame, areas: DataFrame) -> DataFrame:
    """Valid positions once for each area and period they lie in, repeats kept.

    ``mmsi`` becomes a struct of ``area_id`` and ``mmsi``. ``x_km`` and ``y_km``
    place the points of one area on a flat map on which nothing is farther
    apart than on the globe. Areas and positions meet in cells of one degree.
    """
    radius = F.col("radius_km")
    high = _degrees_high(radius)
    wide = F.degrees(F.asin(F.sin(radius / EARTH_RADIUS_KM) / F.cos(F.radians("centre_lat"))))
    cells = lambda centre, half: F.explode(F.sequence(F.floor(F.col(centre) - half - 1e-9), F.floor(F.col(centre) + half + 1e-9)))
    spread = areas.withColumn("_cy", cells("centre_lat", high)).withColumn("_cx", cells("centre_lon", wide))
    placed = typed.where(is_valid()).withColumns({"_cy": F.floor("latitude"), "_cx": F.floor("longitude")})
    in_time = (F.col("timestamp") >= F.col("period_start")) & (F.col("timestamp") < F.col("period_end"))
    met = placed.join(spread, ["_cy", "_cx"]).where(in_time)
    met = met.withColumn("distance_to_center_km", haversine_km("latitude", "longitude", "centre_lat", "centre_lon"))
    narrowest = F.cos(F.radians(F.abs("centre_lat") + high))
    return met.where(F.col("distance_to_center_km") <= radius).select(
        *(F.struct("area_id", "mmsi").alias("mmsi") if c == "mmsi" else F.col(c) for c in AREA_COLUMNS),
        (F.col("longitude") * KM_PER_DEG_LON_EQUATOR * narrowest).alias("x_km"), (F.col("latitude") * KM_PER_DEG_LAT).alias("y_km"),
    )


def multi_area_closest_event(typed: DataFrame, areas: DataFrame, search: EncounterSearch) -> DataFrame:
    """The closest supported encounter of every usable area, one row per area that has one.

    The same search as for one area: clean the tracks, rank the closest report
    pairs, and take the first whose vessels both have enough track around it.
    ``search`` gives the rules; area and period come from ``areas``.
    """
    inside = positions_in_areas(typed, searchable_areas(areas))
    clean = stored(keep_clean(deduped_kinematics(inside, search.layout.chunk_s), search.cleaning))
    # The map's degree is 0.2 % longer than the globe's.
    pairs = pairs_on_grid(clean.withColumn("area_id", F.col("mmsi.area_id")), F.col("x_km"), F.col("y_km"), 1.003, search.proximity, within="area_id")
    closest = Window.partitionBy("mmsi_a.area_id").orderBy(*PAIR_ORDER)
    ranked = stored(pairs.withColumn("candidate_id", F.row_number().over(closest)).where(F.col("candidate_id") <= search.top_k))
    supported = pair_support(ranked, clean, search.support).where("supported")
    event = [F.col(c).getField("mmsi").alias(c) if c in ("mmsi_a", "mmsi_b") else F.col(c) for c in EVENT_COLUMNS]
    return supported.groupBy(F.col("mmsi_a.area_id").alias("area_id")).agg(F.min(F.struct(*event)).alias("event")).select("area_id", "event.*")


def area_stage_counts(typed: DataFrame, areas: DataFrame, search: EncounterSearch) -> DataFrame:
    """Rows and vessels at the month, valid, area and moving stages, for every usable area, zeros included.

    The first two stages depend on the period alone and are counted once for
    each period in use. Every stage is first summed per vessel.
    """
    usable = stored(searchable_areas(areas))
    period = ["period_start", "period_end"]
    days = usable.select(*period).distinct().withColumn("_day", F.explode(F.sequence(utc_day("period_start"), utc_day("period_end"))))
    in_time = (F.col("timestamp") >= F.col("period_start")) & (F.col("timestamp") < F.col("period_end"))
    dated = typed.withColumn("_day", utc_day("timestamp")).join(days, "_day").where(in_time)
    early = dated.groupBy(*period, "mmsi").agg(F.count_if(F.lit(True)).alias("month"), F.count_if(is_valid()).alias("valid"))
    early = early.select(*period, "mmsi", F.inline(F.array(*(F.struct(F.lit(s).alias("stage"), F.col(s).alias("n")) for s in ("month", "valid")))))

    inside = stored(positions_in_areas(typed, usable))
    clean = keep_clean(deduped_kinematics(inside, search.layout.chunk_s), search.cleaning)
    late = [rows.groupBy("mmsi").agg(F.count_if(F.lit(True)).alias("n")).select("mmsi.*", F.lit(s).alias("stage"), "n") for s, rows in (("area", inside), ("moving", clean))]
    vessels = early.join(usable.select("area_id", *period), period).select("area_id", "mmsi", "stage", "n").unionByName(late[0]).unionByName(late[1])
    counts = vessels.where("n > 0").groupBy("area_id", "stage").agg(F.sum("n").alias("rows"), F.count("mmsi").alias("vessels"))
    stages = usable.select("area_id", F.explode(F.array(*map(F.lit, ("month", "valid", "area", "moving")))).alias("stage"))
    return stages.join(counts, ["area_id", "stage"], "left").fillna(0, ["rows", "vessels"])
