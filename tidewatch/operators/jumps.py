"""GPS jump removal against the last kept point.

Whether a point is kept depends on the last point kept before it, a
sequential scan per vessel. To keep every task small even for a vessel with
a large share of the reports, the scan runs per (vessel, time chunk), given
the state entering the chunk (its last kept point). Round 0 assumes that the
last point before each chunk was kept, which holds for most; every later round
scans only the chunks for which the chunk before them has another exit state,
and the rounds stop when there are none.

A scan measures all steps between neighbouring points of many chunks at once,
and follows single points only where such a step is too fast.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE
from tidewatch.sources.sinks import stored

# The scan runs in Python workers; ship this module by value (numpy and pyarrow only).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEPT_SCHEMA = (
    "kind string, mmsi long, chunk long, line_id long, ts long, latitude double, longitude double, "
    "dt_kept long, step_kept_km double"
)
STATE = ("ts", "latitude", "longitude")
START = "struct<in_ts:bigint,in_lat:double,in_lon:double>"
JUMP_FREE_SCHEMA = (
    "line_id bigint, mmsi bigint, timestamp timestamp, latitude double, longitude double, dt_kept bigint, step_kept_km double"
)


def _km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def _follow(ts: np.ndarray, lat: np.ndarray, lon: np.ndarray, first: np.ndarray, max_knots: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(kept, seconds, km) of points in order; ``first`` marks where a new track starts, with a point that is kept."""
    second = ts // 1_000_000

    def steps(before, after) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dt, km = second[after] - second[before], _km(lat[before], lon[before], lat[after], lon[after])
        with np.errstate(divide="ignore", invalid="ignore"):
            return dt, km, (dt > 0) & (km / (dt / 3600.0) / KM_PER_NAUTICAL_MILE <= max_knots)

    kept, dt, km = np.ones(len(ts), bool), np.zeros(len(ts), "i8"), np.zeros(len(ts))
    dt[1:], km[1:], near = steps(slice(None, -1), slice(1, None))
    ends = np.append(np.flatnonzero(first)[1:], len(ts))
    breaks = np.flatnonzero(~near & ~first[1:]) + 1
    settled = 0
    for at, end in zip(breaks.tolist(), ends[np.searchsorted(ends, breaks, "right")].tolist()):
        if at <= settled:
            continue
        # The point before is the last kept one: look for the next that can be reached from it.
        settled, width = at + 1, 8
        while settled < end:
            some = slice(settled, min(settled + width, end))
            later, far, reached = steps(at - 1, some)
            if reached.any():
                k = int(reached.argmax())
                settled += k
                dt[settled], km[settled] = later[k], far[k]
                break
            settled, width = some.stop, 2 * width
        kept[at:settled] = False
    return kept, dt, km


def _scanner(max_knots: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scan chunks that come one after another, in order; a chunk may go on in the next batch."""
    names = [c.split()[0] for c in KEPT_SCHEMA.split(", ")]
    types = [pa.string(), *[pa.int64()] * 4, *[pa.float64()] * 2, pa.int64(), pa.float64()]

    def rows(kind: str, mmsi, chunk, line_id, ts, lat, lon, dt, km) -> pa.RecordBatch:
        values = [[kind] * len(mmsi), mmsi, chunk, line_id, ts, lat, lon, dt, km]
        return pa.RecordBatch.from_arrays([pa.nulls(len(mmsi), t) if v is None else v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        going = None  # the chunk that the last batch ended in: vessel, chunk and last kept point
        for batch in batches:
            if not batch.num_rows:
                continue
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            mmsi, chunk, line_id, ts, lat, lon = map(column, ("mmsi", "chunk", "line_id", *STATE))
            starts = np.flatnonzero(np.append(True, (np.diff(mmsi) != 0) | (np.diff(chunk) != 0)))
            entering = [batch.column(name).fill_null(0).to_numpy()[starts] for name in ("in_ts", "in_lat", "in_lon")]
            has = batch.column("in_ts").is_valid().to_numpy(zero_copy_only=False)[starts]
            if going is not None:
                if going[:2] == (mmsi[0], chunk[0]):
                    has[0] = True
                    for values, value in zip(entering, going[2:]):
                        values[0] = value
                else:
                    yield rows("exit", *([x] for x in going[:2]), None, *([x] for x in going[2:]), None, None)
            # Each chunk's points follow the point it is entered with.
            places = starts[has]
            ts, lat, lon = (np.insert(values, places, known[has]) for values, known in zip((ts, lat, lon), entering))
            mmsi, chunk, line_id = (np.insert(values, places, values[places]) for values in (mmsi, chunk, line_id))
            heads = starts + np.cumsum(has) - has
            first, own = np.zeros(len(ts), bool), np.ones(len(ts), bool)
            first[heads], own[heads[has]] = True, False
            kept, dt, km = _follow(ts, lat, lon, first, max_knots)
            out = kept & own
            yield rows("point", *(x[out] for x in (mmsi, chunk, line_id, ts, lat, lon)), *(pa.array(x[out], mask=first[out]) for x in (dt, km)))
            last = np.maximum.reduceat(np.where(kept, np.arange(len(ts)), 0), heads)
            *_, going = zip(*(x[last[-1:]].tolist() for x in (mmsi, chunk, ts, lat, lon)))
            yield rows("exit", *(x[last[:-1]] for x in (mmsi, chunk)), None, *(x[last[:-1]] for x in (ts, lat, lon)), None, None)
        if going is not None:
            yield rows("exit", *([x] for x in going[:2]), None, *([x] for x in going[2:]), None, None)

    return scan


def iterative_jump_removal(kinematics: DataFrame, max_knots: float = 75.0, chunk_s: int = 3600) -> DataFrame:
    """Points kept when each is judged against the last kept point of its vessel.

    Input rows are one vessel's deduplicated points (mmsi, timestamp,
    latitude, longitude, line_id). Output: the kept points with
    ``dt_kept`` and ``step_kept_km`` from the previous kept point.

    Tracks are scanned in chunks of time. A chunk starts from the last kept
    point before it, which is only known once the chunk before is settled: the
    first round scans all chunks, and each later one those whose start has
    changed. Every round settles at least one more chunk of each vessel, so the
    rounds end by themselves.
    """
    points = stored(kinematics.select(
        "mmsi", "line_id", F.unix_micros("timestamp").alias("ts"), "latitude", "longitude",
        F.floor(F.unix_micros("timestamp") / F.lit(chunk_s * 1_000_000)).cast("long").alias("chunk"),
    ))
    state = F.struct(*(F.col(c).alias(name) for c, name in zip(STATE, ("in_ts", "in_lat", "in_lon")))).cast(START)
    by_time = Window.partitionBy("mmsi").orderBy("chunk")
    # The start that each chunk was last scanned from.
    starts = open_chunks = stored(points.groupBy("mmsi", "chunk").agg(F.max(state).alias("last")).select(
        "mmsi", "chunk", F.lag("chunk").over(by_time).alias("prev_chunk"), F.lag("last").over(by_time).alias("start"),
    ))
    scanned, scanned_again, number = None, None, 0
    while not open_chunks.isEmpty():
        fed = points.join(open_chunks.select("mmsi", "chunk", "start"), ["mmsi", "chunk"]).select("mmsi", "chunk", "line_id", *STATE, "start.*")
        fed = fed.repartition("mmsi", "chunk").sortWithinPartitions("mmsi", "chunk", *STATE, "line_id")
        result = stored(fed.mapInArrow(_scanner(max_knots), KEPT_SCHEMA)).withColumn("round", F.lit(number))
        scanned = result if scanned is None else scanned.unionByName(result)
        number += 1
        exits = result.where(F.col("kind") == "exit").select("mmsi", F.col("chunk").alias("prev_chunk"), state.alias("exit"))
        changed = starts.join(exits, ["mmsi", "prev_chunk"]).where(~F.col("start").eqNullSafe(F.col("exit")))
        open_chunks = stored(changed.select("mmsi", "chunk", "prev_chunk", F.col("exit").alias("start")))
        starts = stored(starts.join(open_chunks, ["mmsi", "chunk"], "left_anti").unionByName(open_chunks))
        again = open_chunks.select("mmsi", "chunk", F.lit(number).alias("last_round"))
        scanned_again = again if scanned_again is None else scanned_again.unionByName(again)
    if scanned is None:
        return kinematics.sparkSession.createDataFrame([], JUMP_FREE_SCHEMA)
    last_rounds = scanned_again.groupBy("mmsi", "chunk").agg(F.max("last_round").alias("last_round"))
    kept = scanned.where(F.col("kind") == "point").join(last_rounds, ["mmsi", "chunk"], "left").where(F.col("round") == F.coalesce("last_round", F.lit(0)))
    return kept.select(
        "line_id", "mmsi", F.timestamp_micros("ts").alias("timestamp"), "latitude", "longitude",
        "dt_kept", "step_kept_km",
    )
