"""Ordered per-key sequences (vessel tracks, pair histories) at scale.

A plain ``Window.partitionBy(vessel)`` sends every report of a vessel to
one task; one busy ferry can then hold a large share of all rows. Here each
key's sequence is cut into time chunks. Window functions run per
(key, chunk), which AQE and hashing spread over many tasks, and the rows at
chunk edges get their neighbours from a small per-chunk summary (one row
per key and chunk) instead of from a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def chunk_of(time_col: str, chunk_s: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(chunk_s * 1_000_000)).cast("bigint")


def with_chunk(df: DataFrame, time_col: str, chunk_s: int) -> DataFrame:
    return df.withColumn(CHUNK, chunk_of(time_col, chunk_s))


def add_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: dict[str, str],
    following: dict[str, str] | None = None,
    chunk_s: int = 3600,
) -> DataFrame:
    """Add columns from the previous and next row of the same key.

    ``order`` must start with a timestamp column and, with ``keys``, be
    unique per row. ``previous`` maps output name to the source column of
    the previous row; ``following`` does the same for the next row. The
    first row of a key gets NULL previous values, the last NULL next values.

    Rows inside a chunk take their neighbours from a window over
    (key, chunk). Only the first and last row of each chunk can have a
    neighbour in another chunk; those edge rows (at most two per key and
    chunk) get a second window over the key, in which the row before a
    chunk's first row is the previous chunk's last row. Both branches read
    the same shuffle, and no join touches the large side.
    """
    following = following or {}
    keys = list(keys)
    if CHUNK not in df.columns:
        df = with_chunk(df, order[0], chunk_s)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    rows = df.withColumn("_is_first", F.row_number().over(w) == 1).withColumn(
        "_is_last", F.lead(F.lit(True)).over(w).isNull()
    )
    rows = rows.withColumns({out: F.lag(src).over(w) for out, src in previous.items()})
    rows = rows.withColumns({out: F.lead(src).over(w) for out, src in following.items()})
    inner = rows.where(~F.col("_is_first") & ~F.col("_is_last"))
    edges = rows.where(F.col("_is_first") | F.col("_is_last"))
    we = Window.partitionBy(*keys).orderBy(*order)
    patched = edges.withColumns({
        out: F.when(F.col("_is_first"), F.lag(src).over(we)).otherwise(F.col(out)) for out, src in previous.items()
    }).withColumns({
        out: F.when(F.col("_is_last"), F.lead(src).over(we)).otherwise(F.col(out)) for out, src in following.items()
    })
    return inner.unionByName(patched).drop("_is_first", "_is_last")


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: str,
    out: str,
    chunk_s: int = 3600,
) -> DataFrame:
    """Per key, the number of rows up to and including this one where ``flag`` is true.

    A running sum inside each (key, chunk) plus the total of all earlier
    chunks. The chunk totals come from the last row of each chunk (one row
    per key and chunk), whose prefix sums over the key are joined back.
    """
    if CHUNK not in df.columns:
        df = with_chunk(df, order[0], chunk_s)
    keys = list(keys)
    part = [*keys, CHUNK]
    w = Window.partitionBy(*part).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_local", F.sum(F.col(flag).cast("bigint")).over(running)).withColumn(
        "_is_last", F.lead(F.lit(True)).over(w).isNull()
    )
    totals = rows.where("_is_last").select(*part, "_local")
    wk = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_local").over(wk), F.lit(0)).alias("_before"))
    joined = rows.join(offsets, part, "inner")
    return joined.withColumn(out, F.col("_before") + F.col("_local")).drop("_local", "_before", "_is_last")


def dedupe_sorted(df: DataFrame, keys: Sequence[str], same: Sequence[str], tiebreak: Sequence[str]) -> DataFrame:
    """Keep the first row of each run equal in ``same`` (NULL equals NULL).

    Rows equal in ``same`` must fall in one (key, chunk) partition, which
    holds when ``same`` includes the chunk's time column. Sorting by
    ``same`` then ``tiebreak`` makes copies adjacent, so the survivor is
    the one first in ``tiebreak`` order. Uses the same partitioning as
    :func:`add_neighbours`, so the two share one shuffle.
    """
    part = [*keys, CHUNK]
    w = Window.partitionBy(*part).orderBy(*same, *tiebreak)
    current = F.struct(*[F.col(c) for c in same])
    prior = F.lag(current).over(w)
    return df.withColumn("_dup", prior.isNotNull() & prior.eqNullSafe(current)).where(~F.col("_dup")).drop("_dup")
