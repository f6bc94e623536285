"""Keep the table of encounter pairs current as reports arrive, late ones included.

The state is a folder of tables that only ever gain arrival days:

- ``positions``: valid positions of the search's area and period;
- ``points``: cleaned points that a day brought (``present``) or took away;
- ``changes``: encounter pairs that a day added or removed;
- ``finished``: after each run, the last day that is done.

A run takes in all days since then. It works only around their reports: a
report can change the cleaning of its vessel for a limited time after it, and
the pairs close to each changed point. What a run that was cut off has
written is not counted as done; the next run does its days again and replaces it.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_SEARCH, KM_PER_NAUTICAL_MILE, EncounterSearch
from tidewatch.functions.geo import in_area
from tidewatch.functions.timecols import utc_day
from tidewatch.operators.proximity import encounter_pairs
from tidewatch.operators.tracks import POSITION_KEY, deduped_kinematics, in_period, is_valid, keep_clean
from tidewatch.sources.positions import typed_with_lineage
from tidewatch.sources.sinks import append_table, write_table

POINT = "mmsi bigint, timestamp timestamp, latitude double, longitude double"
PAIR = (
    "change string, mmsi_a bigint, mmsi_b bigint, ts_a timestamp, ts_b timestamp, event_timestamp timestamp, time_gap_seconds bigint, "
    "separation_m double, lat_a double, lon_a double, lat_b double, lon_b double"
)
PARTITIONS = ("arrival_day", "day")
TABLES = {
    "positions": f"line_id bigint, {POINT}, nav_status string, sog double, arrival_day date, day date",
    "points": f"{POINT}, present boolean, arrival_day date, day date",
    "changes": f"{PAIR}, arrival_day date, day date",
}
FINISHED = "last_day date, finished_at timestamp"
CHANGE_COLUMNS = ("arrival_day", *(column.split()[0] for column in PAIR.split(", ")))


def _read(spark: SparkSession, state: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(f"{state}/{table}")


def _write(df: DataFrame, state: str, table: str) -> None:
    """Add days to a table, or replace them."""
    write_table(df.select(*(column.split()[0] for column in TABLES[table].split(", "))), f"{state}/{table}", PARTITIONS, replace_partitions=True)


def memory_hours(search: EncounterSearch) -> int:
    """For how many hours a report can matter for the cleaning of its vessel's later reports.

    After that the step from it is too old to show motion, and no two points
    of the area are far enough apart to make the step a jump.
    """
    across_s = 3600 * 2 * search.area.radius_km / KM_PER_NAUTICAL_MILE / search.cleaning.max_implied_sog_kn
    return math.ceil(max(across_s, search.cleaning.max_step_gap_s) / 3600)


def _hour(time: str = "timestamp") -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _point_changes(positions: DataFrame, points: DataFrame, new: Column, search: EncounterSearch) -> DataFrame:
    """Cleaned points that each new arrival day brings or takes away.

    For every new day its vessels are cleaned again, as known on that day, for
    the hours that its reports can affect, along with as many hours before,
    whose points only serve as neighbours.
    """
    hours = memory_hours(search)
    touched = positions.where(new).select("mmsi", _hour().alias("_touched"), F.col("arrival_day").alias("_version")).distinct()
    spread = touched.withColumn("_offset", F.explode(F.sequence(F.lit(-hours), F.lit(hours))))
    around = spread.groupBy("mmsi", (F.col("_touched") + F.col("_offset")).alias("_hour"), "_version").agg((F.max("_offset") >= 0).alias("_again"))
    rows = positions.withColumn("_hour", _hour()).join(around, ["mmsi", "_hour"]).where("arrival_day <= _version")
    # Each day's view of a vessel is a track of its own.
    tracks = rows.withColumn("mmsi", F.struct("mmsi", "_version"))
    clean = keep_clean(deduped_kinematics(tracks, search.layout.chunk_s), search.cleaning).where("_again")

    again = around.where("_again").groupBy("mmsi", "_hour").agg(F.array_sort(F.collect_list("_version")).alias("_versions"))
    before = points.where(~new).groupBy(*POSITION_KEY).agg(F.max(F.struct("arrival_day", "present")).alias("_last")).where("_last.present")
    seen = clean.select("mmsi.mmsi", *POSITION_KEY[1:], "_version").unionByName(before.select(*POSITION_KEY, F.lit(None).cast("date").alias("_version")))
    seen = seen.groupBy(*POSITION_KEY).agg(F.collect_set("_version").alias("_seen"), F.max(F.isnull("_version")).alias("_before"))
    held = lambda i: F.when(i < 0, F.col("_before")).otherwise(F.array_contains("_seen", F.get("_versions", i)))
    steps = F.transform("_versions", lambda day, i: F.struct(day.alias("arrival_day"), held(i).alias("present"), held(i - 1).alias("_was")))
    changed = seen.withColumn("_hour", _hour()).join(again, ["mmsi", "_hour"]).select(*POSITION_KEY, F.inline(steps))
    return changed.where("present != _was").withColumn("day", utc_day("timestamp"))


def _pair_changes(points: DataFrame, new: Column, search: EncounterSearch) -> DataFrame:
    """Encounter pairs that each new arrival day adds or removes: a pair holds while both its points are present."""
    span = max(search.proximity.max_time_gap_s, 1)
    slot = F.floor(F.unix_seconds("timestamp") / span)
    near = points.where(new).select(F.explode(F.sequence(slot - 1, slot + 1)).alias("_slot")).distinct()
    history = F.array_sort(F.collect_list(F.struct("arrival_day", "present")))
    known = points.withColumn("_slot", slot).join(near, "_slot", "left_semi").groupBy(*POSITION_KEY).agg(history.alias("_history"))
    unused = {"vessel_name": F.lit(None).cast("string"), "sog": F.lit(None).cast("double"), "cog": F.lit(None).cast("double")}
    pairs = encounter_pairs(known.withColumns(unused), search.area, search.proximity, carry=("_history",))

    def present(history: str, counts) -> Column:
        """The state after the last step that ``counts``."""
        steps = F.filter(history, counts)
        return F.coalesce(F.get(steps, F.size(steps) - 1)["present"], F.lit(False))

    both = lambda counts: present("_history_a", counts) & present("_history_b", counts)
    pairs = pairs.withColumn("arrival_day", F.explode(F.array_union("_history_a.arrival_day", "_history_b.arrival_day"))).where(new)
    now, was = both(lambda step: step.arrival_day <= F.col("arrival_day")), both(lambda step: step.arrival_day < F.col("arrival_day"))
    return pairs.withColumns({"_now": now, "_was": was}).where("_now != _was").withColumns({
        "change": F.when(F.col("_now"), "added").otherwise("removed"), "day": utc_day("event_timestamp"),
    })


def refresh_encounters(raw: DataFrame, state: str, search: EncounterSearch = DEFAULT_SEARCH) -> DataFrame:
    """Take in the arrival days of ``raw`` that ``state`` has not finished yet; return the changes of all days so far.

    ``raw`` may hold only new lines or all lines: those that arrived up to the
    last finished day are passed over, so days must be complete when they are
    taken in. Taking them in one by one or together gives the same changes.

    A pair is told by the vessels, times and places of its two points. Added
    minus removed pairs are the encounter pairs of all lines received so far.
    """
    spark = raw.sparkSession
    for table, schema in TABLES.items():
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*PARTITIONS).parquet(f"{state}/{table}")
    spark.createDataFrame([], FINISHED).write.mode("ignore").parquet(f"{state}/finished")
    last_day = spark.read.parquet(f"{state}/finished").agg(F.max("last_day")).first()[0]
    new = F.col("arrival_day") > F.lit(str(last_day or datetime.date.min)).cast("date")

    typed = typed_with_lineage(raw).withColumns({"arrival_day": utc_day("received_at"), "day": utc_day("timestamp")})
    _write(typed.where(new & in_period(search.period) & is_valid() & in_area(search.area)), state, "positions")
    # At most a row for every two days.
    met = _read(spark, state, "positions").where(new).select(*PARTITIONS).distinct().collect()
    if met:
        reach = math.ceil((memory_hours(search) + 1) / 24)
        days = {r.day + datetime.timedelta(days=step) for r in met for step in range(-reach, reach + 1)}
        near = lambda table: _read(spark, state, table).where(F.col("day").isin(sorted(days)))
        _write(_point_changes(near("positions"), near("points"), new, search), state, "points")
        _write(_pair_changes(near("points"), new, search), state, "changes")
        done = spark.range(1).select(F.lit(max(r.arrival_day for r in met)).alias("last_day"), F.current_timestamp().alias("finished_at"))
        append_table(done, f"{state}/finished")
    return _read(spark, state, "changes").select(*CHANGE_COLUMNS)
