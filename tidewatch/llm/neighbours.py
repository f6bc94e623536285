"""Nearest neighbours in many dimensions, found through random projections to a few.

A projection onto independent Gaussian directions keeps distances on
average: the squared distance of two projected vectors, over their true
squared distance, follows a chi-square distribution. A kd-tree over the
projected vectors yields them nearest first; each is verified by its true
distance, until the distribution says that a better one would most likely
have come up by now.

The top of the tree deals the vectors out to Spark's tasks; each task grows
the tree's lower part over its own vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.vectors import usable
from tidewatch.sources.sinks import stored

AXES = 16  # Even, as the closed form of the distribution needs.
TREE_SAMPLE = 20_000
LEAF_ROWS = 256
BLOCK_ROWS = 65_536
LEAST_DEPTH, MOST_DEPTH = 5, 10
FOUND = "query_id long, vec_id long, distance double"


def chi_square_quantile(share: float, freedom: int = AXES) -> float:
    """The value that a chi-square variable of an even number of degrees of freedom stays under with probability ``share``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def _squared_gaps(place: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from one place to boxes."""
    return (np.maximum(np.maximum(low - place, place - high), 0) ** 2).sum(axis=1)


class KdTree:
    """Halves places at the median of their widest axis, ``depth`` times; ``low`` and ``high`` bound the leaves' regions."""

    def __init__(self, places: np.ndarray, depth: int):
        self.depth, axes = depth, places.shape[1]
        self.axis, self.cut = np.zeros(1 << depth, int), np.full(1 << depth, math.inf)
        regions = {1: (places, np.full(axes, -math.inf), np.full(axes, math.inf))}
        for node in range(1, 1 << depth):
            part, low, high = regions.pop(node)
            if len(part):
                self.axis[node] = axis = int(np.ptp(part, axis=0).argmax())
                self.cut[node] = np.median(part[:, axis])
            axis, cut = self.axis[node], self.cut[node]
            right, middle = part[:, axis] > cut, np.arange(axes) == axis
            regions[2 * node] = part[~right], low, np.where(middle, cut, high)
            regions[2 * node + 1] = part[right], np.where(middle, cut, low), high
        self.low, self.high = (np.stack([regions[leaf][side] for leaf in range(1 << depth, 2 << depth)]) for side in (1, 2))

    def leaf(self, places: np.ndarray) -> np.ndarray:
        node = np.ones(len(places), int)
        for _ in range(self.depth):
            node = 2 * node + (places[np.arange(len(places)), self.axis[node]] > self.cut[node])
        return node - (1 << self.depth)


class Projection:
    """Gaussian directions, the same for all vectors, and the stopping test that goes with them."""

    def __init__(self, dimensions: int, confidence: float):
        self.directions = np.random.default_rng(dimensions).standard_normal((dimensions, AXES))
        self.stretch = chi_square_quantile(confidence)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.astype("f8") @ self.directions

    def reach(self, vector: np.ndarray, bound: float) -> float:
        """Squared projected distance beyond which a vector nearer than ``bound`` is unlikely to lie; rounding is allowed for."""
        return self.stretch * bound * bound + 1e-18 * float(vector @ vector)


class Block:
    """The vectors of one task under their own part of the tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        places = projection.places(vectors)
        leaves = KdTree(places, max(0, math.ceil(math.log2(len(ids) / LEAF_ROWS)))).leaf(places)
        order = np.argsort(leaves, kind="stable")
        self.projection, self.ids, self.vectors, self.places = projection, ids[order], vectors[order], places[order]
        self.starts = np.flatnonzero(np.diff(leaves[order], prepend=-1))
        self.ends = np.append(self.starts[1:], len(ids))
        self.low, self.high = np.minimum.reduceat(self.places, self.starts), np.maximum.reduceat(self.places, self.starts)

    def nearest(self, own: int, vector: np.ndarray, bound: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of up to ``k`` nearest vectors, where ``bound`` is known to hold ``k`` already.

        Leaves are opened nearest first, ever more at a time; each step may tighten the bound.
        """
        place = self.projection.places(vector[None])[0]
        gaps = _squared_gaps(place, self.low, self.high)
        order, at, step = np.argsort(gaps), 0, 1
        ids, distances = np.empty(0, "i8"), np.empty(0)
        while at < len(order) and gaps[order[at]] <= (reach := self.projection.reach(vector, bound)):
            rows = np.concatenate([np.arange(self.starts[i], self.ends[i]) for i in order[at : at + step]])
            rows = rows[(((self.places[rows] - place) ** 2).sum(axis=1) <= reach) & (self.ids[rows] != own)]
            ids = np.append(ids, self.ids[rows])
            distances = np.append(distances, np.sqrt(((self.vectors[rows].astype("f8") - vector) ** 2).sum(axis=1)))
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
            if len(ids) == k:
                bound = min(bound, distances[-1])
            at, step = at + step, 2 * step
        return ids, distances


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _search(index: DataFrame, queries: DataFrame, projection: Projection, dimensions: int, k: int) -> DataFrame:
    """Answer each of ``queries`` (block, id, vector, bound) from its block of ``index`` (block, id, vector).

    A task reads a block's vectors and then, in small batches, its queries,
    so its memory does not depend on how many there are.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            blocks, asks = batch.column("block").to_numpy(), batch.column("bound").is_valid().to_numpy(zero_copy_only=False)
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"), dimensions)
            found = []
            edges = np.flatnonzero((np.diff(blocks, prepend=blocks[0] - 1) != 0) | np.diff(asks, prepend=False)) if len(ids) else []
            for start, end in zip(edges, [*edges[1:], len(ids)]):
                if blocks[start] != current:
                    current, parts, block = blocks[start], [], None
                if not asks[start]:
                    parts.append((ids[start:end], vectors[start:end]))
                    continue
                if parts and not block:
                    block = Block(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), projection)
                if block:
                    bounds = batch.column("bound").to_numpy(zero_copy_only=False)
                    for i in range(start, end):
                        near, distances = block.nearest(ids[i], vectors[i].astype("f8"), bounds[i], k)
                        found.append((np.full(len(near), ids[i]), near, distances))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "distance"])

    rows = index.withColumn("bound", F.lit(None).cast("double")).unionByName(queries)
    # Nulls come first, so a block's own vectors precede its queries.
    return rows.repartition("block").sortWithinPartitions("block", F.isnotnull("bound")).mapInArrow(answer, FOUND)


def _neighbours(vectors: DataFrame, queries: DataFrame, dimensions: int, k: int, confidence: float) -> DataFrame:
    projection = Projection(dimensions, confidence)
    sample = vectors.orderBy(F.xxhash64("id")).limit(TREE_SAMPLE).select("vector").toArrow()
    depth = math.ceil(math.log2(max(vectors.count(), 1) / BLOCK_ROWS))
    tree = KdTree(projection.places(_matrix(sample.column("vector").combine_chunks(), dimensions)), min(max(depth, LEAST_DEPTH), MOST_DEPTH))

    @F.arrow_udf("int")
    def region(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(tree.leaf(projection.places(_matrix(batch, dimensions))), pa.int32())

    @F.arrow_udf("array<int>")
    def regions_in_reach(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, bounds in batches:
            rows = _matrix(batch, dimensions).astype("f8")
            near = (
                np.flatnonzero(_squared_gaps(place, tree.low, tree.high) <= projection.reach(row, bound)).tolist()
                for row, place, bound in zip(rows, projection.places(rows), bounds.to_numpy())
            )
            yield pa.array(near, pa.list_(pa.int32()))

    # A region that outgrows a block is split by id; there are at most 2**MOST_DEPTH regions.
    index = stored(vectors.withColumn("region", region("vector")))
    sizes = dict(index.groupBy("region").agg(F.count_if(F.lit(True))).collect())
    splits = F.array(*(F.lit(-(-sizes.get(i, 1) // BLOCK_ROWS)) for i in range(1 << tree.depth)))
    block = lambda region, split: F.shiftleft(region.cast("long"), 32) + split
    own_split = F.pmod(F.xxhash64("id"), F.get(splits, F.col("region")))
    index = index.select(block(F.col("region"), own_split).alias("block"), "id", "vector")

    # One block near each query bounds how far its neighbours can be, and so which others to ask.
    asked = stored(queries.withColumn("region", region("vector")).withColumn("home", block(F.col("region"), own_split)))
    first = asked.select(F.col("home").alias("block"), "id", "vector", F.lit(math.inf).alias("bound"))
    near = stored(_search(index, first, projection, dimensions, k))
    bounds = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count_if(F.lit(True)) == k, F.max("distance")).alias("bound"))
    rest = asked.join(bounds, "id", "left").fillna(math.inf, ["bound"])
    rest = rest.withColumn("region", F.explode(regions_in_reach("vector", "bound")))
    rest = rest.withColumn("split", F.explode(F.sequence(F.lit(0), F.get(splits, F.col("region")) - 1)))
    rest = rest.withColumn("block", block(F.col("region"), F.col("split"))).where("block != home")
    return near.unionByName(_search(index, rest.select("block", "id", "vector", "bound"), projection, dimensions, k))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = 0.98) -> DataFrame:
    """Per row of ``queries`` its ``k`` nearest ``vectors``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``distance``.

    Both tables hold ``vec_id`` and ``embedding``; other columns are not
    read. Distances are Euclidean, in double precision; equal ones go by
    ``vec_id``. Each true neighbour is found with a probability of at least
    ``confidence``, roughly. With fewer than ``k`` vectors, all are found.

    Vectors with the query's own id are no neighbours of it. Of equal vectors
    the ``k + 1`` smallest ids are indexed: no query can return more. Rows
    that repeat an id are listed one by one; as queries they are answered
    once, for the smallest of their vectors. Rows without an id, and vectors
    that are null, zero, or hold a null or non-finite component take no part.
    Vectors of different lengths are no neighbours.
    """
    good = lambda df: df.where(usable(F.col("embedding")) & F.isnotnull("vec_id")).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = stored(good(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"))
    asked = stored(good(queries).groupBy("id").agg(F.min("vector").alias("vector")))
    found = vectors.sparkSession.createDataFrame([], FOUND)
    for (dimensions,) in asked.select(F.size("vector")).distinct().collect():
        alike = lambda df: df.where(F.size("vector") == dimensions)
        found = found.unionByName(_neighbours(alike(indexed), alike(asked), dimensions, k, confidence))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
