"""Raw report lines with the columns of the report table, made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

RAW = (
    "line_id bigint, source_file string, received_at timestamp, timestamp_text string, mobile_type string, mmsi string, latitude string, "
    "longitude string, nav_status string, sog string, cog string, heading string, imo string, callsign string, vessel_name string, "
    "ship_type string, destination string"
)


def line(line_id: int, mmsi, moment: datetime, lat: float | str | None, lon: float | str | None, received: datetime | None = None, **other) -> dict:
    """One report; ``received`` a second after it unless told otherwise."""
    text = lambda value: None if value is None else str(value)
    row = {
        "line_id": line_id, "source_file": "made-up.csv", "received_at": received or moment + timedelta(seconds=1),
        "timestamp_text": moment.strftime("%Y-%m-%d %H:%M:%S"), "mmsi": text(mmsi), "latitude": text(lat), "longitude": text(lon), "sog": "8.0", "cog": "90",
    }
    return row | {name: text(value) for name, value in other.items()}


def reports(spark: SparkSession, lines: list[dict]) -> DataFrame:
    names = [column.split()[0] for column in RAW.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in lines], RAW)
