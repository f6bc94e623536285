"""Loading typed reports into tables: period ingest, incremental file loads, position store merges.

Rows are written partitioned by source file with dynamic partition
overwrite, so loading a file again replaces exactly that file's rows and
a load stopped part-way leaves nothing behind once it is retried.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import Period, epoch_micros
from tidewatch.functions.geo import valid_coordinates
from tidewatch.sources.positions import typed_with_lineage
from tidewatch.sources.sinks import append_table, checkpoint_root, write_table
from tidewatch.operators.tracks import in_period

LOG_SCHEMA = "source_file string, attempt int, status string, rows_read bigint, started_at timestamp, finished_at timestamp"
INGEST_SCHEMA = (
    "line_id bigint, source_file string, received_at timestamp, timestamp timestamp, mmsi bigint, latitude double, longitude double, "
    "nav_status string, sog double, cog double, heading double, vessel_name string, ship_type string"
)
INGEST_COLUMNS = tuple(column.split()[0] for column in INGEST_SCHEMA.split(", "))


def ingest_split(raw: DataFrame, period: Period) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the period, and the quarantine of lines whose time cannot be read.

    Every line lands in exactly one of: the typed rows, the quarantine, or
    neither (a readable time outside the period).
    """
    return ais_csv_ingest(raw, period), unreadable_times(raw)


def unreadable_times(raw: DataFrame) -> DataFrame:
    """Lines whose time text cannot be read, with their raw text (one pass, no join)."""
    from tidewatch.functions.parsing import with_report_time

    timed = with_report_time(raw.select("line_id", "source_file", "timestamp_text"), "timestamp_text", "_t")
    return timed.where(F.col("_t").isNull()).select("line_id", "source_file", "timestamp_text")


def ais_csv_ingest(raw: DataFrame, period: Period) -> DataFrame:
    """The typed rows of the period, repeats kept, with file lineage."""
    return typed_with_lineage(raw).where(in_period(period)).select(*INGEST_COLUMNS)


def write_ingest(raw: DataFrame, period: Period, output: str) -> DataFrame:
    """Write the period's typed rows to ``positions`` and the quarantine to ``unreadable`` under ``output``; return all rows there.

    Rows of files that are loaded again are replaced, not added.
    """
    write_table(ais_csv_ingest(raw, period), f"{output}/positions", ("source_file",), replace_partitions=True)
    write_table(unreadable_times(raw), f"{output}/unreadable", ("source_file",), replace_partitions=True)
    return raw.sparkSession.read.schema(INGEST_SCHEMA).parquet(f"{output}/positions").select(*INGEST_COLUMNS)


def _literal_time(moment: datetime):
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def pending_files(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Files present in the reports whose latest load attempt is not committed, with their next attempt number."""
    # An attempt has a 'started' entry and, if it succeeded, a 'committed' one.
    done = F.col("status").eqNullSafe("committed").alias("done")
    latest = log.groupBy("source_file").agg(F.max(F.struct("attempt", done)).alias("_last"))
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_read"))
    joined = files.join(latest, "source_file", "left")
    return joined.where(F.col("_last").isNull() | ~F.col("_last.done")).select(
        "source_file", (F.coalesce(F.col("_last.attempt"), F.lit(0)) + 1).cast("int").alias("attempt"), "rows_read"
    )


def incremental_file_load(raw: DataFrame, log: DataFrame, period: Period, output: str) -> DataFrame:
    """Load every file whose latest attempt is not committed; return the log entries of the files loaded.

    ``output`` holds the tables of :func:`write_ingest` and this job's own
    ``log``, which goes on where ``log`` ends, so that the next run skips what
    this one has loaded. A 'started' entry is written before a file is loaded
    and a 'committed' one after its rows are safe. A run that stopped in
    between is repeated, and replaces the rows that it had written.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{output}/log")
    own = spark.read.schema(LOG_SCHEMA).parquet(f"{output}/log")
    started_at = _literal_time(datetime.now(timezone.utc))
    todo = pending_files(raw, log.select(*own.columns).unionByName(own)).checkpoint()

    def entries(status: str, rows_read, finished_at) -> DataFrame:
        return todo.select(
            "source_file", "attempt", F.lit(status).alias("status"), rows_read.cast("bigint").alias("rows_read"),
            started_at.alias("started_at"), finished_at.cast("timestamp").alias("finished_at"),
        )

    append_table(entries("started", F.lit(0), F.lit(None)), f"{output}/log")
    write_ingest(raw.join(todo.select("source_file"), "source_file", "left_semi"), period, output)
    committed = entries("committed", F.col("rows_read"), _literal_time(datetime.now(timezone.utc)))
    append_table(committed, f"{output}/log")
    return committed


def merged_positions(store: DataFrame, raw: DataFrame, loaded_at: datetime) -> DataFrame:
    """The store after merging new valid typed reports, keyed by (mmsi, timestamp).

    Among new rows of one key the latest arrival wins, then the larger
    line_id; a winner replaces the stored row. The pick is an aggregation
    of a struct led by (received_at, line_id), combined map-side.
    """
    typed = typed_with_lineage(raw).where(
        F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull() & valid_coordinates()
    )
    values = ("latitude", "longitude", "nav_status", "sog", "cog", "heading", "vessel_name", "ship_type", "source_file")
    newest = typed.groupBy("mmsi", "timestamp").agg(
        F.max(F.struct("received_at", "line_id", *values)).alias("n")
    )
    merged = store.alias("s").join(newest.alias("n"), ["mmsi", "timestamp"], "full_outer")
    has_new = F.col("n.n").isNotNull()
    out = merged.select(
        "mmsi", "timestamp",
        *[F.when(has_new, F.col(f"n.n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in values],
        F.when(has_new, _literal_time(loaded_at)).otherwise(F.col("s.loaded_at")).alias("loaded_at"),
    )
    return out.select(
        "mmsi", "timestamp", "latitude", "longitude", "nav_status", "sog", "cog", "heading",
        "vessel_name", "ship_type", "source_file", "loaded_at",
    )


def position_store_upsert(store: str, raw: DataFrame) -> DataFrame:
    """Merge new reports into the position store at the path ``store``, in place; return the whole store.

    The merge is checkpointed first, so the write no longer reads the files
    that it replaces. Merging the same reports twice changes nothing but ``loaded_at``.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    merged = merged_positions(spark.read.parquet(store), raw, datetime.now(timezone.utc)).checkpoint()
    write_table(merged, store)
    return spark.read.parquet(store)
