"""Reading tables, running totals without a single-task sort, and what Python workers remember."""

from __future__ import annotations

import sys
import types

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.sources.sinks import stored


def running_total(df: DataFrame, order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows before this one by the unique column ``order``.

    Rows are sorted into ranges, each range is summed on its own, and the
    ranges' sums (one row each) shift the totals inside them.
    """
    ranges = df.repartitionByRange(F.col(order)).withColumn("_range", F.spark_partition_id())
    ranges = stored(ranges)
    sums = ranges.groupBy("_range").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.join(F.broadcast(shifts), "_range")
        .withColumn(total, F.col("_shift") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_range", "_shift")
    )


def worker_cache(name: str) -> dict:
    """A dict that lives as long as the Python worker process, across its tasks."""
    home = sys.modules.setdefault("tidewatch_worker_cache", types.ModuleType("tidewatch_worker_cache"))
    return home.__dict__.setdefault(name, {})


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
