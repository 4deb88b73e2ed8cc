"""Hard negatives against all pairs.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from latentrec.llm import negatives as module
from latentrec.llm.negatives import best_of_trees, cover_tree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain(anchors: list[tuple], rows: list[tuple], k: int = 5) -> set[tuple]:
    """The same by comparing every anchor with every row."""

    def usable(row):
        return None not in row[:3] and row[1] and all(x is not None and math.isfinite(x) for x in row[1])

    def scored(a, others):
        return sorted((-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a[1], o[1])), o[0]) for o in others if len(o[1]) == len(a[1]))

    rows, found = [r for r in rows if usable(r)], set()
    for a in filter(usable, anchors):
        for p, positive in scored(a, [r for r in rows if r[2] == a[2] and r[0] != a[0]])[:k]:
            fits = [(s, n) for s, n in scored(a, [r for r in rows if r[2] != a[2]]) if -80 * p <= -100 * s <= -100 * p]
            found |= {(a[0], positive, i, n, -p, -s) for i, (s, n) in enumerate(fits[:k], 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clusters, copies across labels, long and short vectors, and odd ones."""
    draw = np.random.default_rng(11)
    centres = draw.standard_normal((6, 8))
    made = [(i, (centres[i % 6] * (1 + i % 3) + draw.standard_normal(8) * 0.3).tolist(), i % 4, "own") for i in range(600)]
    made += [(1000 + i, made[12][1], i % 2, "own") for i in range(60)]
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [3.0, 1.0], [1.0, 1.5]]
    made += [(2000 + i, v, i % 2, None) for i, v in enumerate(odd)]
    return [*made, (3000, made[3][1], None, "own"), (None, made[3][1], 1, "own")]


def test_negatives_are_those_of_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "TREE", 200)
    monkeypatch.setattr(module, "LEAF", 16)
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = [r for r in rows if r[0] is None or r[0] % 10 == 0 or r[0] >= 2000]
    found = mine_hard_negatives(table.where("vec_id is null or vec_id % 10 = 0 or vec_id >= 2000"), table).collect()
    assert len(found) == len(set(found)) > 500
    assert {tuple(r) for r in found} == plain(anchors, rows)


def test_no_anchors_and_no_candidates(spark, rows):
    table = spark.createDataFrame(rows[:20], SCHEMA)
    assert mine_hard_negatives(table.where("false"), table).count() == 0
    assert mine_hard_negatives(table, table.where("false")).count() == 0


def test_searching_a_tree_leaves_out_what_lies_outside(monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.integers(-90, 90, (40, 16)) * 10
    vectors = np.repeat(centres, 50, axis=0) + draw.integers(-9, 10, (2000, 16))
    monkeypatch.setattr(module, "LEAF", 50)
    tree, read = cover_tree(vectors, np.arange(2000), np.zeros(2000, np.int64)), []
    monkeypatch.setattr(module, "mapped", lambda array: array)
    products = module._products
    monkeypatch.setattr(module, "_products", lambda q, x: read.append(len(x)) or products(q, x))
    high = np.array([np.iinfo(np.int64).max])
    query, ids, scores = best_of_trees([tree], vectors[:1], -high, high, 3, lambda rows, i, _: np.ones((len(rows), len(i)), bool))
    exact = vectors @ vectors[0]
    assert scores.tolist() == sorted(exact.tolist())[:-4:-1] and exact[ids].tolist() == scores.tolist()
    assert sum(read) < 500


def test_scores_beyond_53_bits_are_exact():
    large = np.array([[2**30 + 1, 2**30 - 1]])
    assert module._products(large, large)[0, 0] == (2**30 + 1) ** 2 + (2**30 - 1) ** 2
