"""A Merkle manifest of a dataset: one root vouches for every record, and each record can prove that it belongs.

Records are leaves. Per group they form a tree in which up to three
consecutive nodes make the one above; the groups' tops form the last tree
in the same way. Only every fifth level is stored. A proof needs the levels
between as well: each stored subtree makes them again from its own nodes,
gives its records their siblings, and forgets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.sinks import stored

FAN_OUT = 3
LEVELS = 5
WIDTH = FAN_OUT**LEVELS
ROW_BITS = 33  # monotonically_increasing_id() counts a partition's rows in so many bits.
PROOF = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def record_digest(*fields: Column) -> Column:
    """The leaf of a record: each field as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings, lowest level first."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level.left, node, level.right)))


def _placed(records: DataFrame) -> DataFrame:
    """``tree``, ``size`` of the tree, ``place`` in it, ``node`` and ``record``, by ``tree``, ``key`` and ``node``.

    Rows are sorted into ranges, so a large tree spreads over many tasks; the
    counts per tree and range tell where each range goes on.
    """
    order = ["tree", "key", "node"]
    rows = stored(records.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", ROW_BITS)
    runs = rows.groupBy("tree", part.alias("_range")).agg(F.min("_row").alias("_first"), F.count_if(F.lit(True)).alias("_n"))
    runs = runs.select(
        F.col("tree").alias("_tree"), "_range",
        F.expr("sum(_n) over (partition by tree)").alias("size"),
        F.expr("coalesce(sum(_n) over (partition by tree order by _range rows between unbounded preceding and 1 preceding), 0) - _first").alias("_shift"),
    )
    return rows.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_range"))).select(
        "tree", "size", (F.col("_row") + F.col("_shift")).alias("place"), "node", "record"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned runs of ``WIDTH`` nodes of one tree as ``members``, in order."""
    members = F.array_sort(F.collect_list(F.struct("place", "node", "record")))
    return nodes.groupBy("tree", "size", F.floor(F.col("place") / WIDTH).alias("block")).agg(members.alias("members"))


def _levels() -> Column:
    """The nodes of a block and of the levels above it, up to the next stored level or the tree's top."""
    run = lambda nodes, i: F.array_join(F.slice(nodes, i * FAN_OUT + 1, FAN_OUT), "")
    runs = lambda nodes: F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN_OUT).cast("int"))
    above = lambda nodes: F.transform(runs(nodes), lambda i: digest(run(nodes, i)))
    ends = lambda levels: (F.col("size") <= WIDTH) & (F.size(F.element_at(levels, -1)) == 1)
    grown = lambda levels, _: F.when(ends(levels), levels).otherwise(F.concat(levels, F.array(above(F.element_at(levels, -1)))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(F.col("members.node")), grown)


def _grow(records: DataFrame, folder: str) -> tuple[int, DataFrame]:
    """Store every ``LEVELS``-th level of each tree; how many were stored, and the trees' tops."""
    spark, nodes, count = records.sparkSession, _placed(records), 0
    while True:
        path = f"{folder}/{count}"
        _blocks(nodes).write.mode("overwrite").option("compression", "zstd").parquet(path)
        blocks, count = spark.read.parquet(path), count + 1
        top = F.get(F.element_at("levels", -1), F.lit(0))
        # The levels depend on the old size, so they are worked out before it changes.
        nodes = blocks.withColumn("levels", _levels()).select(
            "tree", F.ceil(F.col("size") / WIDTH).alias("size"), F.col("block").alias("place"), top.alias("node"), F.lit(None).cast("string").alias("record")
        )
        if blocks.where(F.col("size") > WIDTH).isEmpty():
            return count, nodes


def write_manifest(records: DataFrame, folder: str, group: str = "source", key: str = "doc_id", leaf: str = "leaf") -> None:
    """Build the trees over ``records`` and store them under ``folder``, in place of an earlier manifest there.

    ``leaf`` holds each record's digest, see :func:`record_digest`; every
    other column comes along and is returned with the record's proof. Within
    a ``group`` records go by ``key``, then by leaf, so that the order of the
    input does not matter; groups go by name. Null keys and the null group
    come first. Repeated rows are leaves of their own. A table without rows
    has no root.

    The summary is written last: a manifest that was cut off has none.
    """
    spark = records.sparkSession
    rows = stored(records.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct("*").alias("record")))
    levels, tops = _grow(rows, f"{folder}/groups")
    groups = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node", F.struct(F.col("tree").alias("group")).alias("record"))
    top_levels, root = _grow(groups, f"{folder}/root")
    found = root.first()
    summary = [(found.node if found else None, levels, top_levels)]
    spark.createDataFrame(summary, "root string, levels int, top_levels int").write.mode("overwrite").parquet(f"{folder}/summary")


def manifest_root(spark: SparkSession, folder: str) -> str | None:
    return spark.read.parquet(f"{folder}/summary").first().root


def _own_proof(place: Column) -> Column:
    """The siblings of the block's node at ``place``, on each level below the block's top."""

    def siblings(nodes: Column, level: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FAN_OUT), level)).cast("int")
        first = at - at % FAN_OUT
        joined = lambda start, n: F.array_join(F.slice(nodes, start + 1, n), "")
        return F.struct(joined(first, at - first).alias("left"), joined(at + 1, first + FAN_OUT - 1 - at).alias("right"))

    return F.transform(F.slice("levels", 1, F.size("levels") - 1), siblings)


def _prove(spark: SparkSession, folder: str, count: int, tops: DataFrame) -> DataFrame:
    """``record``, ``node``, ``top`` and ``proof`` of every leaf, given the ``top`` of each tree and the proof from there on."""
    above = tops.withColumn("_block", F.lit(0).cast("long"))
    for level in reversed(range(count)):
        blocks = spark.read.parquet(f"{folder}/{level}").withColumn("levels", _levels())
        above = above.withColumnsRenamed({"tree": "_tree", "proof": "_above"})
        joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
        proven = F.transform("members", lambda m, i: F.struct(
            m.place.alias("_block"), m.node.alias("node"), m.record.alias("record"), F.concat(_own_proof(i), "_above").alias("proof")
        ))
        rows = joined.select("tree", "top", F.inline(proven))
        above = rows.select("tree", "top", "_block", "proof")
    return rows


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the manifest with its columns, ``subroot`` (its group's top) and ``proof``.

    A proof lists, from the leaf up to the root, the digests left and right
    of the record's own node; both are empty where a node stands alone.
    Columns of the records named ``subroot`` or ``proof`` are replaced.
    """
    summary = spark.read.parquet(f"{folder}/summary").first()
    start = spark.range(1).select(F.lit(0).alias("tree"), F.lit(summary.root).alias("top"), F.array().cast(PROOF).alias("proof"))
    groups = _prove(spark, f"{folder}/root", summary.top_levels, start)
    tops = groups.select(F.col("record.group").alias("tree"), F.col("node").alias("top"), "proof")
    proven = _prove(spark, f"{folder}/groups", summary.levels, tops)
    names = [name for name in proven.select("record.*").columns if name not in ("subroot", "proof")]
    return proven.select(*(F.col("record")[name].alias(name) for name in names), F.col("top").alias("subroot"), "proof")
