"""The live report feed: typing, lateness and exactly-once batch sinks.

Reports arrive in arrival-time (``received_at``) order. A report whose own
time lies more than an hour before its arrival is late and ignored, so
once the feed has reached arrival time W, no report older than W - 1 h can
still come. All streaming jobs that keep state use that bound: it follows
``received_at`` (monotone in the feed), never the report's own time, which
can run ahead of arrival on bad clocks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators.tracks import ts_literal

MAX_DELAY_S = 3600
BATCH = "batch_id"


def read_feed(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Raw report files landing in ``folder`` (Parquet), as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(folder)
    )


def on_time(max_delay_s: int = MAX_DELAY_S):
    """Reports with a readable time that arrived at most ``max_delay_s`` after it."""
    delay = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return F.col("timestamp").isNotNull() & (delay <= F.lit(max_delay_s * 1_000_000))


def settled_before(raw_batch: DataFrame) -> Column:
    """The time before which no on-time report can come after ``raw_batch``; lines of any kind move it on."""
    reached = raw_batch.agg(F.unix_micros(F.max("received_at"))).first()[0] or 0
    return ts_literal(reached - MAX_DELAY_S * 1_000_000)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace this batch's folder of a table, so a replayed batch never duplicates rows."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH}={batch_id}"))


def read_batch(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    """What one batch wrote to a table; no rows before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(table, f"{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches written to a table so far (empty with its schema when none)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop (for bounded runs and tests)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
