"""Track simplification for map export (Douglas-Peucker within a distance tolerance)."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import KM_PER_DEG_LAT, KM_PER_DEG_LON_EQUATOR

# The simplifier runs in Python workers; ship this module by value (numpy and pandas only).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMPLE_SCHEMA = "mmsi long, segment_no int, ts long, latitude double, longitude double"


def _keep_mask(x: np.ndarray, y: np.ndarray, tol: float) -> np.ndarray:
    """Douglas-Peucker with an explicit stack: keep the points needed to stay within ``tol``."""
    n = len(x)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        dx, dy = x[j] - x[i], y[j] - y[i]
        seg = dx * dx + dy * dy
        px, py = x[i + 1:j] - x[i], y[i + 1:j] - y[i]
        if seg == 0:
            d = np.hypot(px, py)
        else:
            t = np.clip((px * dx + py * dy) / seg, 0.0, 1.0)
            d = np.hypot(px - t * dx, py - t * dy)
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    return keep


def _simplifier(tol_m: float):
    def simplify(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "latitude", "longitude"], kind="stable")
        lat = pdf["latitude"].to_numpy(dtype="float64")
        lon = pdf["longitude"].to_numpy(dtype="float64")
        kx = KM_PER_DEG_LON_EQUATOR * 1000.0 * math.cos(math.radians(float(np.mean(lat))))
        keep = _keep_mask(lon * kx, lat * KM_PER_DEG_LAT * 1000.0, tol_m)
        return pdf.loc[keep, ["mmsi", "segment_no", "ts", "latitude", "longitude"]]

    return simplify


def track_simplification(clean: DataFrame, tolerance_m: float = 50.0, max_silence_s: int = 1800,
                         chunk_s: int = 3600) -> DataFrame:
    """The points of each voyage segment needed to draw it within ``tolerance_m``.

    Voyages are the segments of :func:`tidewatch.operators.segments.voyage_segments`.
    Each segment is simplified per time chunk, with both chunk ends kept,
    so one long voyage never becomes one huge task; every dropped point
    still lies within the tolerance of the drawn line.
    """
    from tidewatch.operators.segments import ORDER, _with_previous
    from tidewatch.operators.sequence import CHUNK, running_count

    seq = _with_previous(clean.select("mmsi", *ORDER), chunk_s)
    gap = F.unix_seconds("timestamp") - F.unix_seconds("_pts")
    seq = seq.withColumn("_new", F.col("_pts").isNull() | (gap > max_silence_s))
    seq = running_count(seq, ["mmsi"], ORDER, "_new", "segment_no", chunk_s)
    rows = seq.select("mmsi", F.col("segment_no").cast("int"), CHUNK, F.unix_micros("timestamp").alias("ts"),
                      "latitude", "longitude")
    kept = rows.groupBy("mmsi", "segment_no", CHUNK).applyInPandas(_simplifier(tolerance_m), SIMPLE_SCHEMA)
    return kept.select("mmsi", "segment_no", F.timestamp_micros("ts").alias("timestamp"), "latitude", "longitude")
