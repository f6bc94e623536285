"""Exact order statistics per group without sorting any group in one task.

A value at rank ``ceil(p * n)`` is found in two passes over counts: a
histogram of coarse buckets locates the bucket holding the rank, then the
distinct values inside that bucket are counted. Both passes are
aggregations (combined map-side), and the only windows run over distinct
buckets or distinct values, never over raw rows, so a group holding a
large share of all rows is no problem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_position(n: Column, num: int, den: int) -> Column:
    """ceil(n * num / den) in exact integer arithmetic."""
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")


def values_at_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    ranks: dict[str, tuple[int, int]],
    bucket: Column | None = None,
) -> DataFrame:
    """One row per group with, for each ``name -> (num, den)``, the value at rank ceil(n num / den).

    Rows with a NULL value are ignored. ``bucket`` must be non-decreasing in
    ``value``; it defaults to the value itself (good for coarse values such
    as speeds with one decimal).
    """
    groups = list(groups)
    rows = df.where(F.col(value).isNotNull()).select(*groups, value)
    rows = rows.withColumn("_b", bucket if bucket is not None else F.col(value))
    hist = rows.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    wg = Window.partitionBy(*groups)
    wc = wg.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_cnt").over(wc)).withColumn("_n", F.sum("_cnt").over(wg))
    targets = F.array(*[F.struct(F.lit(name).alias("_name"), rank_position(F.col("_n"), num, den).alias("_pos"))
                        for name, (num, den) in ranks.items()])
    picked = (
        hist.select(*groups, "_b", "_cnt", "_cum", "_n", F.inline(targets))
        .where((F.col("_cum") - F.col("_cnt") < F.col("_pos")) & (F.col("_pos") <= F.col("_cum")))
        .select(*groups, "_b", "_name", (F.col("_pos") - (F.col("_cum") - F.col("_cnt"))).alias("_inner"))
    )
    inner = rows.join(picked, [*groups, "_b"]).groupBy(*groups, "_name", "_inner", value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    wi = Window.partitionBy(*groups, "_name").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = inner.withColumn("_ic", F.sum("_c").over(wi))
    chosen = inner.where((F.col("_ic") - F.col("_c") < F.col("_inner")) & (F.col("_inner") <= F.col("_ic")))
    return chosen.groupBy(*groups).pivot("_name", list(ranks)).agg(F.first(value))
