"""Mix sources to target token shares by entropy balancing."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import running_total
from tidewatch.llm.text import word_count
from tidewatch.sources.sinks import stored

GROUP_ROWS = 2_000
TOLERANCE = 1e-7


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Per source: documents, size and target size.

    Sources in code point order, null last, take the weights in turn and
    share the size of the whole corpus. No target exceeds ``max_copies``
    times its source; the excess goes to the others by weight, until none is
    above. Only a level and a count per pass reach the driver.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.lit(True)).alias("n_docs"))
    totals = totals.withColumns({"_order": F.struct(F.col("source").isNull(), "source"), "_one": F.lit(1)})
    ranked = running_total(totals, "_order", "_one", "_rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    sources = stored(ranked.select("source", "source_size", "n_docs", weight.alias("_weight")))
    cap = F.col("source_size") * max_copies
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("_weight") * level
        now = sources.agg(
            F.count_if(full).alias("capped"),
            (F.sum("source_size") - F.coalesce(F.sum(F.when(full, cap)), F.lit(0))).alias("left"),
            F.sum(F.when(~full, F.col("_weight"))).alias("weight"),
        ).first()
        if now.capped == capped or not now.weight:
            break
        level, capped = now.left / now.weight, now.capped
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("_weight") * level)).drop("_weight")


def tilts(sizes: DataFrame, sources: DataFrame, max_copies: int, max_steps: int = 60) -> DataFrame:
    """Per source, the ``tilt`` with which its documents' rates add up to the target.

    Among all rates between 0 and ``max_copies`` that meet the target, the
    closest to 1 in relative entropy are ``min(max_copies, exp(tilt * size /
    mean size))``. The tilts solve the convex dual; each Newton step is one
    aggregation over the counts of documents by source and size, kept inside
    a shrinking bracket. ``max_steps`` bounds the bisections that double
    precision allows; usually ten steps do.
    """
    x = F.col("size") * F.col("n_docs") / F.col("source_size")
    cells = stored(
        sizes.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .where("size > 0 and target > 0 and target < source_size * {}".format(max_copies))
        .select("_source", "size", "n", x.alias("x"), "target", "source_size")
    )
    smallest = cells.groupBy("_source").agg(F.min("x").alias("x"), F.first("target").alias("t"), F.first("source_size").alias("s"))
    grows = F.col("t") > F.col("s")
    state = stored(smallest.select(
        F.col("_source").alias("_key"),
        F.lit(0.0).alias("tilt"),
        F.when(grows, 0.0).otherwise(-1e6).alias("low"),
        F.when(grows, math.log(max_copies) / F.col("x")).otherwise(0.0).alias("high"),
    ))
    for _ in range(max_steps):
        rate = F.exp(F.col("tilt") * F.col("x"))
        tokens = F.col("n") * F.col("size")
        free = rate < max_copies
        step = (
            cells.join(state, F.col("_source").eqNullSafe(F.col("_key")))
            .groupBy("_key", "tilt", "low", "high", "target")
            .agg(
                F.sum(tokens * F.least(rate, F.lit(float(max_copies)))).alias("sum"),
                F.sum(F.when(free, tokens * F.col("x") * rate).otherwise(0.0)).alias("slope"),
            )
            .withColumn("off", F.col("sum") - F.col("target"))
            .withColumns({
                "low": F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high")),
                "newton": F.col("tilt") - F.try_divide("off", "slope"),
            })
        )
        inside = (F.col("newton") >= F.col("low")) & (F.col("newton") <= F.col("high"))
        settled = F.abs("off") <= TOLERANCE * F.col("target")
        halfway = (F.col("low") + F.col("high")) / 2
        state = stored(step.select(
            "_key",
            F.when(settled, F.col("tilt")).when(inside, F.col("newton")).otherwise(halfway).alias("tilt"),
            "low", "high", settled.alias("settled"),
        ))
        if state.where("not settled").isEmpty():
            break
    # Rounded, so that the order in which Spark adds up cannot change a document's copies between runs.
    return state.select("_key", F.round("tilt", 9).alias("tilt"))


def _round_rates(group: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Whole copies per document that keep the running sum of words next to the wanted one."""
    group = group.sort_values(["size", "doc_id", "_row"], ascending=[False, True, True])
    owed, copies = 0.0, []
    for size, rate in zip(group["size"].tolist(), group["_rate"].tolist()):
        owed += rate * size
        n = min(max(round(owed / size), 0), max_copies) if size else round(rate)
        owed -= n * size
        copies.append(n)
    return pd.DataFrame({"_row": group["_row"], "copies": copies})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are in words. Taking every document ``copies`` times brings each
    source to its target, up to about one short document for every
    ``GROUP_ROWS`` rows. Null and empty texts have size 0 and one copy;
    documents without a source form a source of their own; repeated rows
    are documents of their own. An empty table gives an empty table.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = stored(source_targets(sized, weights, max_copies).withColumnRenamed("source", "_source"))
    sizes = sized.groupBy("source", "size").agg(F.count_if(F.lit(True)).alias("n"))
    solved = tilts(sizes, sources, max_copies)
    x = F.col("size") * F.col("n_docs") / F.col("source_size")
    rate = (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("tilt").isNotNull(), F.least(F.exp(F.col("tilt") * x), F.lit(float(max_copies))))
        .when(F.col("target") > 0, float(max_copies))
        .otherwise(0.0)
    )
    plan = sources.join(solved, F.col("_source").eqNullSafe(F.col("_key")), "left").drop("_key")
    rated = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumns({
        "_rate": rate,
        "_group": F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / GROUP_ROWS)),
        "_row": F.monotonically_increasing_id(),
    })
    rated = stored(rated.select("_row", "doc_id", "source", "size", "source_size", "target", "_rate", "_group"))
    copies = (
        rated.groupBy("source", "_group")
        .applyInPandas(lambda group: _round_rates(group, max_copies), "_row long, copies int")
        .withColumnRenamed("_row", "_id")
    )
    return rated.join(copies, F.col("_row") == F.col("_id")).select("doc_id", "source", "size", "source_size", "target", "copies")
