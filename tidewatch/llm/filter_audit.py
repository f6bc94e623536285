"""What each filter of a chain removes, and what another filter would have removed anyway, for every order of the chain.

Documents are reduced to masks of the filters they fail, and the masks are
counted per part of the corpus. A decision diagram per part holds the counts:
it asks one filter after the other. Swapping two neighbouring levels gives
the diagram of the next order, and the path on which every filter passes
tells what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.quality import CONTINUATION
from tidewatch.llm.text import utf8

FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
STEP = (
    "filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)


@dataclass(frozen=True)
class FilterLimits:
    """A: words a text needs. B: percent of its words that must differ. C: percent of capitals it may have. D: signs it may not hold."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capital_percent: int = 10
    banned_signs: bytes = b"#$%&*|"


def failure_mask(text: bytes, limits: FilterLimits = FilterLimits()) -> int:
    """The filters A to D that a text fails, A as the lowest bit."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < limits.min_words,
        100 * len(set(words)) < limits.min_distinct_percent * len(words),
        100 * capitals > limits.max_capital_percent * len(text.translate(None, CONTINUATION)),
        len(text.translate(None, limits.banned_signs)) < len(text),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


def _masks(text: Column, limits: FilterLimits) -> Column:
    @F.arrow_udf("int")
    def masks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([failure_mask(t, limits) for t in utf8(texts)], pa.int32())

    return masks(text)


def count_failures(docs: DataFrame, labels: DataFrame, limits: FilterLimits = FilterLimits()) -> DataFrame:
    """Per ``part`` and ``mask`` of failed filters: ``documents``, and how many of them are ``good`` or ``toxic``.

    A to D judge a text alone, see :class:`FilterLimits`. E fails when a
    smaller ``doc_id`` anywhere in ``docs`` has the same text; rows that
    repeat a ``doc_id`` do not fail each other, and rows without one are
    neither copies nor originals. Null texts are empty texts. The part is the
    document's ``lang``, empty if null. ``labels`` say per ``doc_id`` whether
    ``quality`` or ``toxic`` is 1; documents without labels are neither.
    """
    one = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)))
    known = labels.groupBy(F.col("doc_id").alias("_id")).agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), _masks(F.col("text"), limits).alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text"),
    )
    flags = ["part", "mask", "good", "toxic"]
    rows = rows.join(known, F.col("doc_id") == F.col("_id"), "left").fillna(False, ["good", "toxic"])
    rows = rows.groupBy("doc_id", "text", *flags).agg(F.count_if(F.lit(True)).alias("n"))
    # A text's copies meet as sums, so that a text repeated millions of times is a few rows.
    first = F.min(F.struct("doc_id", "n"))
    texts = rows.groupBy("text", *flags, F.isnull("doc_id").alias("nameless")).agg(F.sum("n").alias("n"), first.alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("text"))
    original = F.when(F.col("nameless"), F.col("n")).when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = texts.withColumn("original", original).select("part", "good", "toxic", F.inline(F.array(
        F.struct("mask", F.col("original").alias("n")),
        F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
    )))
    total = lambda name: F.sum(F.when(F.col(name), F.col("n")).otherwise(0))
    return split.groupBy("part", "mask").agg(F.sum("n").alias("documents"), total("good").alias("good"), total("toxic").alias("toxic"))


@dataclass(frozen=True, eq=False, slots=True)
class Node:
    """A question to one filter, or an end without branches, with the weights of all documents below it."""

    weights: tuple[int, ...]
    passes: Node | None = None
    fails: Node | None = None


class Diagram:
    """A decision diagram over failure masks; the first filter is asked at the top, and equal branches are one node."""

    def __init__(self, weights: dict[int, tuple[int, ...]], filters: str):
        self.order, self._known = filters, {}
        none = (0,) * len(next(iter(weights.values())))
        ends = {w: Node(w) for w in {none, *weights.values()}}
        # The first filter is the mask's lowest bit, so reversed masks put it on top.
        masks = (int(f"{i:0{len(filters)}b}"[::-1], 2) for i in range(1 << len(filters)))
        level = [ends[weights.get(mask, none)] for mask in masks]
        while len(level) > 1:
            level = [self._node(p, f) for p, f in zip(level[::2], level[1::2])]
        self.top = level[0]

    def _node(self, passes: Node, fails: Node) -> Node:
        key = (id(passes), id(fails))
        if key not in self._known:
            self._known[key] = Node(tuple(map(sum, zip(passes.weights, fails.weights))), passes, fails)
        return self._known[key]

    def swap(self, level: int) -> None:
        """Let the filters at ``level`` and below it change places."""
        done: dict[int, Node] = {}

        def swapped(node: Node, depth: int) -> Node:
            if id(node) not in done:
                if depth:
                    done[id(node)] = self._node(swapped(node.passes, depth - 1), swapped(node.fails, depth - 1))
                else:
                    p, f = node.passes, node.fails
                    done[id(node)] = self._node(self._node(p.passes, f.passes), self._node(p.fails, f.fails))
            return done[id(node)]

        self.top = swapped(self.top, level)
        a, b = self.order[level : level + 2]
        self.order = self.order[:level] + b + a + self.order[level + 2 :]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter of the order with the weights it keeps and removes, along the path where all pass."""
        node = self.top
        for name in self.order:
            yield name, node.passes.weights, node.fails.weights
            node = node.passes


def neighbour_swaps(n: int) -> Iterator[int]:
    """Swaps of neighbours that lead through all orders of ``n`` things: the last one wanders through each order of the others."""
    if n < 2:
        return
    ways = (range(n - 2, -1, -1), range(n - 1))
    yield from ways[0]
    for turn, swap in enumerate(neighbour_swaps(n - 1), 1):
        yield swap + turn % 2
        yield from ways[turn % 2]


def audit(weights: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[dict]:
    """All steps of all orders for one part, from its (documents, good, toxic) per mask."""
    diagram = Diagram(weights, filters)
    orders = [(diagram.order, list(diagram.steps()))]
    for level in neighbour_swaps(len(filters)):
        diagram.swap(level)
        orders.append((diagram.order, list(diagram.steps())))
    # Asked first, a filter removes all that fail it; asked last, those that fail nothing else.
    failing = {steps[0][0]: steps[0][2][0] for _, steps in orders}
    alone = {steps[-1][0]: steps[-1][2][0] for _, steps in orders}
    removals = dict.fromkeys(filters, 0)
    for _, steps in orders:
        for name, _, removed in steps:
            removals[name] += removed[0]
    return [
        {
            "filter_order": order, "step": step, "kept": kept[0], "removed": removed[0], "redundant": failing[name] - removed[0],
            "unique_fails": alone[name], "good_lost": removed[1], "toxic_lost": removed[2], "shapley": removals[name],
        }
        for order, steps in orders
        for step, (name, kept, removed) in enumerate(steps, 1)
    ]


def audit_filters(failures: DataFrame) -> DataFrame:
    """Per ``part``, ``filter_order`` and ``step``: what the step does in a chain of filters in that order.

    ``failures`` is the result of :func:`count_failures`. ``kept`` and
    ``removed`` count documents after and at the step, ``good_lost`` and
    ``toxic_lost`` the labelled ones among those removed. ``redundant`` ones
    fail the step's filter too but went earlier. ``unique_fails`` fail this
    filter only. ``shapley`` sums what the filter removes over all orders.
    Every part has a row for each order and step; no documents, no parts.
    """

    @F.arrow_udf(f"array<struct<{STEP.replace(' ', ':').replace(',:', ',')}>>")
    def audited(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(name, {"string": pa.string(), "int": pa.int32()}.get(of, pa.int64())) for name, of in map(str.split, STEP.split(","))]))
        for parts in batches:
            yield pa.array([audit({m["mask"]: (m["documents"], m["good"], m["toxic"]) for m in part}) for part in parts.to_pylist()], kind)

    masks = failures.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks"))
    return masks.select("part", F.inline(audited("masks")))
