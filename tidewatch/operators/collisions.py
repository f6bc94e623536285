"""Before and after a close encounter: vessels on collision course, and what became of them afterwards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import KM_PER_NAUTICAL_MILE, CleaningRules, EncounterSearch
from tidewatch.functions.geo import local_x_km, local_y_km

MINUTE = 60


@dataclass(frozen=True)
class CourseRules:
    """How far ahead courses are followed, and the grid on which they meet.

    The time ahead is cut into steps; in each, a vessel lies in the cells that
    its path crosses. At 15 knots that is one or two cells of the default size.
    """

    ahead_s: int = 600
    step_s: int = 120
    cell_km: float = 1.0


def vessel_states(clean: DataFrame, search: EncounterSearch) -> DataFrame:
    """Per vessel and full minute: place (km) and speed (km/s) east and north, from its latest point of the minute before.

    Only points with a speed and a course in [0, 360) count. The vessel is
    moved on from its point to the full minute.
    """
    known = clean.where(F.col("sog").isNotNull() & (F.col("cog") >= 0) & (F.col("cog") < 360))
    micros = F.unix_micros("timestamp")
    known = known.withColumn("_minute", F.ceil(micros / (MINUTE * 1_000_000)) * MINUTE)
    last = F.max(F.struct("timestamp", "line_id", "latitude", "longitude", "sog", "cog")).alias("p")
    last = known.groupBy("mmsi", "_minute").agg(last).select("mmsi", "_minute", "p.*")
    speed, course = F.col("sog") * KM_PER_NAUTICAL_MILE / 3600, F.radians("cog")
    moving = last.withColumns({
        "vx": speed * F.sin(course), "vy": speed * F.cos(course), "_s": F.col("_minute") - micros / 1_000_000,
    })
    return moving.select(
        "mmsi", F.col("_minute").alias("minute"), "vx", "vy",
        (local_x_km(search.area) + F.col("vx") * F.col("_s")).alias("x"), (local_y_km(search.area) + F.col("vy") * F.col("_s")).alias("y"),
    )


def _cells_ahead(states: DataFrame, side: str, rules: CourseRules, margin_km: float) -> DataFrame:
    """Each state once per step ahead and cell that its path comes within ``margin_km`` of; columns end in ``side``."""
    steps = states.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(-(-rules.ahead_s // rules.step_s) - 1))))

    def cells(place: str, speed: str) -> Column:
        start = F.col(place) + F.col(speed) * F.col("step") * rules.step_s
        end = start + F.col(speed) * rules.step_s
        cell = lambda km: F.floor(km / rules.cell_km)
        return F.explode(F.sequence(cell(F.least(start, end) - margin_km), cell(F.greatest(start, end) + margin_km)))

    spread = steps.withColumn("cx", cells("x", "vx")).withColumn("cy", cells("y", "vy"))
    return spread.select("minute", "step", "cx", "cy", *(F.col(c).alias(f"{c}_{side}") for c in ("mmsi", "x", "y", "vx", "vy")))


def collision_course_warnings(clean: DataFrame, pairs: DataFrame, search: EncounterSearch, rules: CourseRules = CourseRules()) -> DataFrame:
    """Per full minute: vessel pairs that straight on would come within the search's separation, and whether they did.

    Both vessels keep course and speed for ``ahead_s`` seconds; their smallest
    distance in that time is the prediction, at its earliest moment when the
    distance does not change. ``happened`` tells whether ``pairs`` holds an
    encounter of the two in that time, both ends included.

    Vessels are joined on the cells that their paths cross in the same step of
    time. A pair may share several; it counts in the one where the first vessel
    is at the closest moment, so no pair is lost or found twice.
    """
    states = vessel_states(clean, search)
    near_km, rounding = search.proximity.max_separation_m / 1000, 1e-6
    a = _cells_ahead(states, "a", rules, rounding)
    b = _cells_ahead(states, "b", rules, near_km + rounding)
    met = a.join(b, ["minute", "step", "cx", "cy"]).where("mmsi_a < mmsi_b")
    dx, dy = F.col("x_b") - F.col("x_a"), F.col("y_b") - F.col("y_a")
    vx, vy = F.col("vx_b") - F.col("vx_a"), F.col("vy_b") - F.col("vy_a")
    # The distance is smallest where the gap is square to the relative motion.
    closing = F.try_divide(-(dx * vx + dy * vy), vx * vx + vy * vy)
    met = met.withColumn("t", F.least(F.greatest(F.coalesce(closing, F.lit(0.0)), F.lit(0.0)), F.lit(float(rules.ahead_s))))
    t = F.col("t")
    here = (
        (F.col("step") == F.least(F.floor(t / rules.step_s), F.lit(-(-rules.ahead_s // rules.step_s) - 1)))
        & (F.col("cx") == F.floor((F.col("x_a") + F.col("vx_a") * t) / rules.cell_km))
        & (F.col("cy") == F.floor((F.col("y_a") + F.col("vy_a") * t) / rules.cell_km))
    )
    metres = lambda x, y: F.sqrt(x * x + y * y) * 1000
    warnings = met.where(here).select(
        "minute", "mmsi_a", "mmsi_b", metres(dx, dy).alias("distance_m"), t.alias("seconds_to_cpa"), metres(dx + vx * t, dy + vy * t).alias("predicted_cpa_m")
    ).where(F.col("predicted_cpa_m") <= search.proximity.max_separation_m)

    event = F.unix_micros("event_timestamp") / 1_000_000
    minutes = F.sequence(F.ceil((event - rules.ahead_s) / MINUTE) * MINUTE, F.floor(event / MINUTE) * MINUTE, F.lit(MINUTE).cast("bigint"))
    met = pairs.select("mmsi_a", "mmsi_b", F.explode(minutes).alias("minute")).distinct().withColumn("_met", F.lit(True))
    return warnings.join(met, ["minute", "mmsi_a", "mmsi_b"], "left").select(
        F.timestamp_seconds("minute").alias("minute"), "mmsi_a", "mmsi_b", "distance_m", "seconds_to_cpa", "predicted_cpa_m",
        F.coalesce("_met", F.lit(False)).alias("happened"),
    )


@dataclass(frozen=True)
class AftermathRules:
    """Reports of a vessel count as its aftermath from more than ``wait_s`` up to ``watch_s`` seconds after the encounter."""

    wait_s: int = 45
    watch_s: int = 600


def vessel_aftermath(moments: DataFrame, reports: DataFrame, cleaning: CleaningRules, rules: AftermathRules) -> DataFrame:
    """Per (``mmsi``, ``closest_ts``) of ``moments``: its ``outcome`` and the ``silence_s`` until it was heard again.

    A forward as-of join. Reports are cut into slots of ``watch_s`` seconds: a
    moment looks into the two slots that its watch overlaps. Only if they are
    silent does the first report of the next slot with any count, which comes
    from a table of one row per vessel and slot.
    """
    size = rules.watch_s * 1_000_000
    moment, time = F.unix_micros("closest_ts"), F.unix_micros("timestamp")
    start, end = moment + rules.wait_s * 1_000_000, moment + size
    heard = reports.where("mmsi is not null and timestamp is not null").select("mmsi", time.alias("_time"), "sog", "line_id", F.floor(time / size).alias("_slot"))
    asked = moments.select("mmsi", "closest_ts").distinct()

    watched = asked.withColumn("_slot", F.explode(F.sequence(F.floor(start / size), F.floor(end / size)))).join(heard, ["mmsi", "_slot"])
    inside = F.col("_time") <= end
    speed = F.when(inside & (F.col("sog") >= 0) & (F.col("sog") <= cleaning.max_reported_sog_kn), F.struct("_time", -F.col("line_id"), "sog"))
    found = watched.where(F.col("_time") > start).groupBy("mmsi", "closest_ts").agg(
        F.min("_time").alias("_first"), F.count_if(inside).alias("_n"), F.max(speed)["sog"].alias("_sog")
    )

    slots = heard.groupBy("mmsi", "_slot").agg(F.min("_time").alias("_opens"))
    ends = asked.select("mmsi", F.floor(end / size).alias("_slot"), F.lit(None).cast("bigint").alias("_opens")).distinct()
    # Latest slots first, so that the smallest opening time so far is the next one.
    later = F.expr("min(_opens) over (partition by mmsi order by _slot desc range between unbounded preceding and 1 preceding)")
    following = slots.unionByName(ends).withColumn("_next", later).where("_opens is null").select("mmsi", "_slot", "_next")

    stopped = F.when(F.col("_sog") < cleaning.min_moving_sog_kn, "stopped").otherwise("moving")
    outcome = F.when(F.coalesce("_n", F.lit(0)) == 0, "silent").when(F.isnull("_sog"), "unknown").otherwise(stopped)
    silence = F.floor((F.coalesce("_first", "_next") - moment) / 1_000_000)
    joined = asked.withColumn("_slot", F.floor(end / size)).join(following, ["mmsi", "_slot"], "left").join(found, ["mmsi", "closest_ts"], "left")
    return joined.select("mmsi", "closest_ts", outcome.alias("outcome"), silence.cast("bigint").alias("silence_s"))


def collision_aftermath(episodes: DataFrame, reports: DataFrame, cleaning: CleaningRules, rules: AftermathRules = AftermathRules()) -> DataFrame:
    """Collision suspects: encounter episodes after which a vessel stopped or fell silent.

    ``episodes`` come with their closest moment. ``reports`` are all typed
    positions, so that a vessel which leaves the search area is still heard.
    A vessel without any report in the watched time is ``silent``; else its
    latest plausible speed tells whether it is ``stopped`` or ``moving``, and
    without one the outcome is ``unknown``.
    """
    sides = F.inline(F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"mmsi_{s}").alias("mmsi")) for s in ("a", "b"))))
    sided = episodes.select("*", sides)
    after = vessel_aftermath(sided, reports, cleaning, rules)
    fate = lambda column, s: F.max(F.when(F.col("side") == s, F.col(column)))
    joined = sided.join(after, ["mmsi", "closest_ts"]).groupBy("mmsi_a", "mmsi_b", "episode_no", "closest_ts", "min_separation_m").agg(
        fate("outcome", "a").alias("outcome_a"), fate("silence_s", "a").alias("silence_a_s"),
        fate("outcome", "b").alias("outcome_b"), fate("silence_s", "b").alias("silence_b_s"),
    )
    return joined.withColumn("suspect", F.arrays_overlap(F.array("outcome_a", "outcome_b"), F.array(F.lit("silent"), F.lit("stopped"))))
