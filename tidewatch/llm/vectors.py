"""Near-duplicate vectors: an epsilon grid order join on cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.links import smallest_connected
from tidewatch.operators.graph import connected_components
from tidewatch.sources.sinks import stored

AXES = 8
AXES_SAMPLE = 20_000
BLOCK_ROWS = 1024
FAN_OUT = 32
RUNS = 12
RUN_BYTES = 32 << 20
BLOCK = "block long, size int, ids binary, copies binary, vectors binary, low array<double>, high array<double>"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, dimensions)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The leading principal axes of the directions in ``vectors``, as columns.

    They are fitted on ``AXES_SAMPLE`` vectors: the axes decide only how much
    the join can skip, never which pairs it finds.
    """
    sample = vectors.orderBy(F.xxhash64("id")).limit(AXES_SAMPLE).select("vector").toArrow()
    rows = _matrix(sample.column("vector").combine_chunks(), dimensions)
    _, axes = np.linalg.eigh(rows.T @ rows - len(rows) * np.outer(rows.mean(axis=0), rows.mean(axis=0)))
    return axes[:, ::-1][:, :AXES].copy()


def ordered_blocks(vectors: DataFrame, dimensions: int, axes: np.ndarray, reach: float) -> DataFrame:
    """``vectors`` (id, copies, vector) sorted by grid cell and cut into blocks with their bounding boxes."""

    @F.arrow_udf("array<double>")
    def projected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            places = _matrix(batch, dimensions) @ axes
            yield pa.FixedSizeListArray.from_arrays(pa.array(places.ravel()), places.shape[1]).cast(pa.list_(pa.float64()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                places = np.stack(part.column("place").to_numpy(zero_copy_only=False))
                row = {
                    "block": block, "size": part.num_rows,
                    "ids": part.column("id").to_numpy().tobytes(),
                    "copies": part.column("copies").to_numpy().tobytes(),
                    "vectors": _matrix(part.column("vector"), dimensions).tobytes(),
                    "low": places.min(axis=0).tolist(), "high": places.max(axis=0).tolist(),
                }
                yield pa.RecordBatch.from_pylist([row], schema=kind)
                block += 1

    kind = pa.schema([
        ("block", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary()),
        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
    ])
    placed = stored(vectors.withColumn("place", projected("vector")))
    cell = F.transform("place", lambda p: F.floor(p / reach))
    tasks = max(1, placed.count() // (8 * BLOCK_ROWS))
    sequence = placed.withColumn("cell", cell).repartitionByRange(tasks, "cell", "place").sortWithinPartitions("cell", "place")
    return stored(sequence.select("id", "copies", "vector", "place").mapInArrow(cut, BLOCK))


def near_blocks(blocks: DataFrame, reach: float, dimensions: int) -> DataFrame:
    """Pairs (``a`` <= ``b``) of blocks whose boxes are at most ``reach`` apart.

    ``run_a`` and ``run_b`` number the run of neighbouring blocks that each lies
    in: ``RUNS`` of them, or more where they would exceed ``RUN_BYTES``.
    The sequence is joined with itself from the top: intervals of blocks are
    compared by their common boxes, and only pairs that may hold a link are
    opened into the intervals below them.
    """
    from pyspark.sql import Window

    # One row per block: the numbering sorts boxes only.
    boxes = blocks.select("block", "low", "high")
    levels = [stored(boxes.withColumn("node", F.row_number().over(Window.orderBy("block")) - 1))]
    size = levels[0].count()
    run = max(1, min(size // RUNS, RUN_BYTES // (8 * BLOCK_ROWS * max(dimensions, 1))))
    merged = lambda name, pick: F.array(*(pick(F.get(name, i)) for i in range(AXES)))
    while size > 1:
        up = levels[-1].groupBy(F.floor(F.col("node") / FAN_OUT).alias("node"))
        levels.append(stored(up.agg(merged("low", F.min).alias("low"), merged("high", F.max).alias("high"))))
        size = -(-size // FAN_OUT)
    pairs = levels[-1].select(F.col("node").alias("a"), F.col("node").alias("b"))
    for level in reversed(levels[:-1]):
        side = lambda s: level.select(
            F.floor(F.col("node") / FAN_OUT).alias(s), F.col("node").alias(f"{s}_node"), F.col("low").alias(f"{s}_low"), F.col("high").alias(f"{s}_high")
        )
        gaps = F.zip_with(
            F.zip_with("a_low", "b_high", lambda x, y: x - y), F.zip_with("b_low", "a_high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0))
        )
        apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        opened = pairs.join(side("a"), "a").join(side("b"), "b").where("a_node <= b_node").where(apart <= reach * reach)
        pairs = stored(opened.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    named = lambda s: levels[0].select(F.col("node").alias(s), F.col("block").alias(f"{s}_block"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select(
        F.col("a_block").alias("a"), F.col("b_block").alias("b"), F.floor(F.col("a") / run).alias("run_a"), F.floor(F.col("b") / run).alias("run_b")
    )


def link_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links`` and ``component_id``.

    Two vectors are linked if their cosine is at least ``least_cosine``.
    ``component_id`` is the smallest ``vec_id`` reachable over links.
    Vectors that are null, zero, or hold a null or non-finite component link
    with nothing, and neither do vectors of different lengths. Equal vectors
    are compared once and counted as often as they occur, repeated rows
    included. Other columns are not read.

    Unit vectors with that cosine are at most ``reach`` apart, and so are
    their places on any axes. Sorted by cells of that width on the leading
    principal axes, the vectors form a sequence whose distant blocks need no
    comparison; the rest are compared as matrices, two blocks at a time. A
    task compares all blocks of two runs, so a block travels once for each run
    and not once for each block near it.
    """
    reach = math.sqrt(2 - 2 * least_cosine) * (1 + 1e-9)
    good = vectors.where(usable(F.col("embedding"))).groupBy(F.col("embedding").alias("vector"))
    good = stored(good.agg(F.min("vec_id").alias("id"), F.count_if(F.lit(True)).alias("copies")))
    found = None
    for (dimensions,) in good.select(F.size("vector")).distinct().collect():
        alike = good.where(F.size("vector") == dimensions)
        axes = principal_axes(alike, dimensions)
        axes = np.pad(axes, ((0, 0), (0, AXES - axes.shape[1])))
        blocks = ordered_blocks(alike, dimensions, axes, reach)
        links = _linked(blocks, near_blocks(blocks, reach, dimensions), dimensions, least_cosine)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = stored(found)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("id != top"), "id", "top")
    known = (
        good.join(counts, "id", "left")
        .join(components, "id", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("label", "id").alias("label"))
    )
    vector = F.when(usable(F.col("embedding")), F.col("embedding"))
    return (
        vectors.select("vec_id", vector.alias("vector"))
        .join(stored(known), "vector", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("label", "vec_id").alias("component_id"))
    )


def blocks_by_runs(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """The data of each block, once for every two runs that have pairs with it."""
    runs = [F.col("run_a").alias("left_run"), F.col("run_b").alias("right_run")]
    needed = pairs.select(*runs, F.explode(F.array("a", "b")).alias("block")).distinct()
    return needed.join(blocks.select("block", "ids", "copies", "vectors"), "block")


def _linked(blocks: DataFrame, pairs: DataFrame, dimensions: int, least: float) -> DataFrame:
    """Per vector with links between two runs of blocks: their number, and a vector (``top``) that it is connected with."""

    def compare(near: pa.Table, data: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in data.column(name)]
        place = {block: i for i, block in enumerate(data.column("block").to_pylist())}
        ids, copies, vectors = read("ids", "i8"), read("copies", "i8"), [v.reshape(-1, dimensions) for v in read("vectors", "f8")]
        start = np.cumsum([0, *map(len, ids)])
        links, top = np.zeros(start[-1], "i8"), np.arange(start[-1])
        for a, b in zip(*(map(place.get, near.column(side).to_pylist()) for side in "ab")):
            linked = vectors[a] @ vectors[b].T >= least
            if a == b:
                np.fill_diagonal(linked, False)
            rows, columns = np.nonzero(linked)
            if not len(rows):
                continue
            links[start[a] : start[a + 1]] += np.bincount(rows, copies[b][columns], len(ids[a])).astype("i8")
            if a != b:
                links[start[b] : start[b + 1]] += np.bincount(columns, copies[a][rows], len(ids[b])).astype("i8")
            u, v = top[start[a] + rows], top[start[b] + columns]
            if (apart := u != v).any():
                top = smallest_connected(u[apart], v[apart], len(top))[top]
        some, every = np.flatnonzero(links), np.concatenate([*ids, np.zeros(0, "i8")])
        return pa.table({"id": every[some], "links": links[some], "top": every[top[some]]})

    data = blocks_by_runs(blocks, pairs)
    return pairs.groupBy("run_a", "run_b").cogroup(data.groupBy("left_run", "right_run")).applyInArrow(compare, "id long, links long, top long")
