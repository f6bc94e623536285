"""From raw report text to typed positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.parsing import parse_double, parse_long, with_report_time

MEASURES = ("latitude", "longitude", "sog", "cog", "heading")
TEXTS = ("nav_status", "vessel_name", "ship_type")

POSITION_COLUMNS = (
    "line_id", "timestamp", "mmsi", "latitude", "longitude", "nav_status",
    "sog", "cog", "heading", "vessel_name", "ship_type",
)


def typed_columns(carry: tuple[str, ...] = ()) -> list:
    """Select list that types one raw line with a parsed ``_time`` column; ``carry`` columns follow line_id."""
    return [
        F.col("line_id").cast("bigint").alias("line_id"),
        *[F.col(c) for c in carry],
        F.col("_time").alias("timestamp"),
        parse_long("mmsi").alias("mmsi"),
        *[parse_double(c).alias(c) for c in ("latitude", "longitude")],
        F.col("nav_status").cast("string").alias("nav_status"),
        *[parse_double(c).alias(c) for c in ("sog", "cog", "heading")],
        F.col("vessel_name").cast("string").alias("vessel_name"),
        F.col("ship_type").cast("string").alias("ship_type"),
    ]


def typed_once(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type each line exactly once.

    The typed values are built inside a one-element ``inline`` generator.
    Filters on typed columns cannot be pushed below a generator, so later
    period, validity and area predicates read the parsed values instead of
    repeating the text parsing inside every predicate.
    """
    timed = with_report_time(raw, "timestamp_text", "_time")
    return timed.select(F.inline(F.array(F.struct(*typed_columns(carry)))))


def typed_positions(raw: DataFrame) -> DataFrame:
    """One typed row per raw line, repeats kept.

    Times go through the fixed layout chain, the vessel id must be plain
    digits, measures are decimal text (``NaN`` allowed) and texts are kept
    as they are. No range checks: sentinel values such as 91 or 511 stay.
    """
    return typed_once(raw)


def typed_with_lineage(raw: DataFrame) -> DataFrame:
    """Typed positions plus the file each line came from and its arrival time."""
    return typed_once(raw, carry=("source_file", "received_at")).select(
        "line_id", "source_file", "received_at", *[c for c in POSITION_COLUMNS if c != "line_id"]
    )
