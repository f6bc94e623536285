"""Connected components of a graph given as links, for graphs of any shape and size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.sinks import stored


def connected_components(links: DataFrame, src: str = "mmsi_a", dst: str = "mmsi_b") -> DataFrame:
    """Label every linked vertex (``id``) with the smallest vertex of its component (``label``).

    Each round hangs every vertex's larger neighbours, then its smaller
    ones, on the smallest neighbour, until each component is a star around
    its smallest vertex. Rounds grow with the logarithm of the longest chain,
    not with its length. Only sums reach Spark's driver; each round's links
    are stored in the shared folder.
    """
    edges = stored(links.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where("u > v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _hang(both, F.least("u", "least")).where("other > u").select(F.col("other").alias("u"), F.col("top").alias("v"))
        down = stored(edges.distinct())
        hung = _hang(down, F.col("least"))
        edges = hung.select(F.col("other").alias("u"), F.col("top").alias("v")).unionByName(hung.select("u", F.col("top").alias("v")))
        edges = stored(edges.where("u > v").distinct())
        now = edges.agg(F.count_if(F.lit(True)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("v").alias("id")).distinct().withColumn("label", F.col("id"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(tops)


def _hang(edges: DataFrame, top: Column) -> DataFrame:
    """Each edge (``u``, ``other``) with the smallest vertex around ``u`` as ``top``.

    ``least(u, u)`` hides that the aggregate is already dealt out by ``u``:
    the join then shuffles both sides, and Spark can split a hub's edges.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select(F.least("u", "u").alias("_u"), "least")
    return edges.withColumnRenamed("v", "other").join(least, F.col("u") == F.col("_u")).select("u", "other", top.alias("top"))


def encounter_graph_components(closest: DataFrame) -> DataFrame:
    """Per vessel in any link: its component id (smallest member), size and link count."""
    links = closest.select("mmsi_a", "mmsi_b")
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    link_counts = links.join(labels.withColumnRenamed("id", "mmsi_a"), "mmsi_a").groupBy("label").agg(
        F.count(F.lit(1)).alias("component_links")
    )
    return labels.join(sizes, "label").join(link_counts, "label").select(
        F.col("id").alias("mmsi"), F.col("label").alias("component_id"), "component_size", "component_links"
    )
