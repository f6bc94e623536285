"""Data-quality audits of the raw reports and of the load log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import haversine_km, valid_coordinates
from tidewatch.functions.parsing import is_blank, parse_double, parse_long, with_report_time

# Raw fields checked for unreadable text, in report order, with the name used in reports.
CHECKED_FIELDS = (
    ("timestamp_text", "timestamp", lambda c: F.col("_parsed_time")),
    ("mmsi", "mmsi", parse_long),
    ("latitude", "latitude", parse_double),
    ("longitude", "longitude", parse_double),
    ("sog", "sog", parse_double),
    ("cog", "cog", parse_double),
    ("heading", "heading", parse_double),
)


def id_category(text: str = "mmsi") -> Column:
    """What kind of vessel id a raw text is: missing, unreadable, not_nine_digits, ship or other_station."""
    typed = parse_long(text)
    return (
        F.when(is_blank(text), F.lit("missing"))
        .when(typed.isNull(), F.lit("unreadable"))
        .when(~typed.between(100_000_000, 999_999_999), F.lit("not_nine_digits"))
        .when(F.floor(typed / F.lit(100_000_000)).between(2, 7), F.lit("ship"))
        .otherwise(F.lit("other_station"))
    )


def mmsi_validity_audit(raw: DataFrame) -> DataFrame:
    """Lines and distinct ids per vessel id category: missing, unreadable, wrong length, ship, other station."""
    return raw.select(id_category().alias("category"), parse_long("mmsi").alias("id")).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("ids")
    )


def unidentified_report_recovery(raw: DataFrame) -> DataFrame:
    """Every line without a usable ship id, with the ship that its call sign belongs to and whether it adds a position.

    A call sign, without white space at its ends and in upper case, stands
    for a ship if all ship lines that carry it name one and the same id.
    ``adds_position`` is true when the line has a time and valid coordinates
    at which the recovered ship is not known yet. Repeated lines stay repeated.
    """
    sign = F.upper(F.regexp_replace("callsign", r"^\s+|\s+$", ""))
    lines = with_report_time(raw, "timestamp_text", "_time").select(
        "line_id", "source_file", F.col("mmsi").alias("mmsi_text"), (id_category() == "ship").alias("_ship"), parse_long("mmsi").alias("_mmsi"),
        F.when(~sign.isin("", "UNKNOWN"), sign).alias("_sign"),
        "_time", parse_double("latitude").alias("_lat"), parse_double("longitude").alias("_lon"),
    )
    # Typed inside a generator, so that later tests do not repeat the parsing.
    lines = lines.select(F.inline(F.array(F.struct("*"))))
    placed = F.col("_time").isNotNull() & valid_coordinates("_lat", "_lon")
    ships = lines.where("_ship")
    owners = ships.where("_sign is not null").groupBy("_sign").agg(F.min("_mmsi").alias("recovered_mmsi"), F.max("_mmsi").alias("_other"))
    owners = owners.where("recovered_mmsi = _other").drop("_other")
    place = ["recovered_mmsi", "_time", "_lat", "_lon"]
    known = ships.where(placed).select(F.col("_mmsi").alias("recovered_mmsi"), *place[1:]).distinct().withColumn("_known", F.lit(True))
    found = lines.where("not _ship").join(owners, "_sign", "left").join(known, place, "left")
    adds = F.col("recovered_mmsi").isNotNull() & placed & F.isnull("_known")
    return found.select("line_id", "source_file", "mmsi_text", "recovered_mmsi", adds.alias("adds_position"))


def timestamp_format_audit(raw: DataFrame) -> DataFrame:
    """Lines per file and time layout (day_first, year_first, iso, missing, unreadable)."""
    labelled = with_report_time(raw.select("source_file", "timestamp_text"), "timestamp_text", "_t", "format")
    return labelled.groupBy("source_file", "format").agg(F.count(F.lit(1)).alias("lines"))


def late_report_audit(raw: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """Per file: lines, timed lines, lines that arrived more than ``max_delay_s`` late, the worst delay."""
    timed = with_report_time(raw.select("source_file", "timestamp_text", "received_at"), "timestamp_text", "ts")
    rows = timed.withColumn(
        "_delay", F.unix_micros("received_at") - F.unix_micros("ts")
    )
    late = F.col("_delay") > F.lit(max_delay_s * 1_000_000)
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("ts").alias("timed"),
        F.count_if(late).alias("late"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        F.min(F.when(late, F.col("ts"))).alias("earliest_late_ts"),
    )


def duplicate_report_audit(typed: DataFrame) -> DataFrame:
    """Vessel-seconds reported more than once: lines, distinct positions, widest spread in metres.

    Distinct positions of one vessel at one second come from the receivers
    that heard it, so the set per group is small; its widest pair is found
    with array functions on that set, without exploding pairs into rows.
    """
    rows = typed.where(
        F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    groups = rows.groupBy("mmsi", "timestamp").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.collect_set(F.struct("latitude", "longitude")).alias("_pos"),
    ).where(F.col("n_lines") >= 2)

    def widest_from(p):
        return F.array_max(F.transform("_pos", lambda q: haversine_km(p.latitude, p.longitude, q.latitude, q.longitude)))

    spread = F.array_max(F.transform("_pos", widest_from)) * F.lit(1000.0)
    return groups.select(
        "mmsi", "timestamp", "n_lines", F.size("_pos").cast("bigint").alias("n_positions"),
        F.coalesce(spread, F.lit(0.0)).alias("max_spread_m"),
    )


def bad_field_list(typed_name: str = "bad_fields"):
    """Names of fields whose text is present but unreadable, in report order.

    Expects the parsed time in ``_parsed_time`` (see :func:`with_report_time`).
    """
    checks = [F.when(~is_blank(raw) & parser(raw).isNull(), F.lit(name)) for raw, name, parser in CHECKED_FIELDS]
    return F.filter(F.array(*checks), lambda x: x.isNotNull()).alias(typed_name)


def quarantine_bad_reports(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Lines with at least one present but unreadable field, with the file they came from."""
    timed = with_report_time(raw, "timestamp_text", "_parsed_time")
    listed = timed.select(*raw.columns, bad_field_list()).where(F.size("bad_fields") > 0)
    if keep_raw:
        return listed
    return listed.select("line_id", "source_file", "bad_fields")


def ingest_reconciliation(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Each file found in the reports or the load log, with its state: missing, incomplete, mismatch or ok."""
    lines = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    attempts = log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("attempt", "status")).alias("_last"),
        F.max(F.when(F.col("status") == "committed", F.struct("attempt", "rows_read"))).alias("_committed"),
    )
    out = lines.join(attempts, "source_file", "full_outer").select(
        "source_file",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_last.status").alias("last_status"),
        F.col("_committed.rows_read").cast("bigint").alias("committed_rows"),
    )
    state = (
        F.when(F.col("attempts") == 0, F.lit("missing"))
        .when(F.col("last_status") != "committed", F.lit("incomplete"))
        .when(~F.col("committed_rows").eqNullSafe(F.col("lines")), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("state", state)


def approx_distinct_vessels_daily(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact report count and a HyperLogLog++ estimate of distinct vessels."""
    from tidewatch.functions.timecols import utc_day

    rows = typed.where(F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("mmsi", rsd).cast("double").alias("vessels_estimate"),
    )


def busy_cells(typed: DataFrame, share: float = 0.01) -> DataFrame:
    """0.01 degree cells holding at least ``share`` of all valid reports, with their counts.

    Cell counts are an aggregation combined map-side, so only one partial
    count per cell and partition crosses the network; the total comes from
    the same counts.
    """
    from tidewatch.functions.geo import degree_cell, valid_coordinates

    rows = typed.where(F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull() & valid_coordinates())
    cells = rows.groupBy(
        degree_cell("latitude", 100).alias("cell_lat"), degree_cell("longitude", 100).alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("n"))
    total = cells.agg(F.sum("n").alias("total"))
    return cells.crossJoin(F.broadcast(total)).where(F.col("n") >= F.col("total") * F.lit(share)).select(
        "cell_lat", "cell_lon", F.col("n").cast("double").alias("count_estimate")
    )
