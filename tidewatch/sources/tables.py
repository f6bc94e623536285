"""Reading the stored tables the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REPORTS = "ais_reports"
POSITION_STORE = "position_store"
INGEST_LOG = "ingest_log"
SEARCH_AREAS = "search_areas"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw report lines: every field still text, plus line id, file and arrival time."""
    return read_table(spark, folder, REPORTS)
