"""Nearest neighbours against brute force. Vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewatch.llm import neighbours
from tidewatch.llm.neighbours import KdTree, chi_square_quantile, nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, rank string"


def brute_force(rows: list[tuple], query: int, k: int) -> list[tuple]:
    vector = next(np.array(v, "f4").astype("f8") for i, v, _ in rows if i == query)
    near = ((float(np.sqrt(((np.array(v, "f4") - vector) ** 2).sum())), i) for i, v, _ in rows if i != query and len(v) == len(vector))
    return sorted(near)[:k]


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 20))
    points = [(centres[i % 12] + 0.3 * pick.normal(size=20)).tolist() for i in range(1500)]
    points += [points[7]] * 300 + [(np.array(points[8]) * (1 + i * 1e-6)).tolist() for i in range(300)]
    rows = [(i, v, "clash") for i, v in enumerate(points)]
    odd = [(None, points[0], ""), (5000, None, ""), (5100, [0.0] * 20, ""), (5200, [math.nan] * 20, ""), (5300, [None] * 20, ""), (5400, [math.inf] * 20, "")]
    short = [(6000 + i, [1.0, float(i)], "") for i in range(4)]
    table = spark.createDataFrame([*rows, *odd, *short], VECTORS)
    asked = [*range(0, 2100, 50), 7, 8, 1600]
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where(table.vec_id.isin(*asked, 5100, 5200, 5300, 5400, 6000)), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert found.pop(6000) == [(1.0, 6001), (2.0, 6002), (3.0, 6003)]
    assert sorted(found) == sorted(set(asked))
    hits = [pair in found[q] for q in found for pair in brute_force(rows, q, 5)]
    assert all(len(near) == 5 for near in found.values()) and sum(hits) >= 0.97 * len(hits)
    assert found[7] == [(0.0, i) for i in range(1500, 1505)]
    assert found[1600] == [(0.0, 7), *((0.0, i) for i in range(1500, 1504))]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")], [(1, None, "")]])
def test_nothing_near(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    assert nearest_neighbours(table, table).collect() == []


def test_queries_that_no_vector_matches_in_length(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "")], VECTORS)
    assert nearest_neighbours(table, spark.createDataFrame([(2, [1.0], "")], VECTORS)).collect() == []


def test_chi_square_quantiles():
    # Tabled values for 16 degrees of freedom.
    assert chi_square_quantile(0.95, 16) == pytest.approx(26.296, abs=1e-3)
    assert chi_square_quantile(0.5, 16) == pytest.approx(15.338, abs=1e-3)


def test_leaves_lie_in_their_regions():
    places = np.random.default_rng(1).normal(size=(500, 3))
    places[100:200] = places[0]
    tree = KdTree(places, 5)
    leaves = tree.leaf(places)
    assert len(set(leaves)) > 20
    assert (places >= tree.low[leaves]).all() and (places <= tree.high[leaves]).all()
