"""Vector operators against all pairs.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from latentrec.llm import vectors
from latentrec.llm.vectors import _linked, near_copies, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Unrelated vectors, a group of near copies, equal ones, and odd rows."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 16)).astype(np.float32)
    x[100:140] = x[100] + 0.1 * rng.standard_normal((40, 16))
    x[200:230] = x[200]
    rows = [(i, [float(v) for v in x[i]], i % 2 if i < 100 else 1) for i in range(400)]
    nan = float("nan")
    return [*rows, (400, None, 1), (401, [0.0] * 16, 1), (402, [nan] * 16, 1), (403, [None] * 16, 1), (404, rows[200][1], None)]


def matrix(rows):
    return np.array([r[1] for r in rows[:400]], np.float64)


def test_links_are_those_of_all_pairs(spark, rows):
    x, labels = matrix(rows), np.array([r[2] for r in rows[:400]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(400)
    for _ in range(20):
        group = np.array([group[linked[i]].min() for i in range(400)])
    found = {r.vec_id: r for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, r in found.items():
        expected = (linked[i].sum() - 1, group[i], group[i] == i) if i < 400 else (0, i, True)
        assert (r.n_links, r.component_id, r.kept) == expected


def test_a_chain_that_meets_in_one_bucket_stays_whole():
    """Links 1-3, 3-4 and 4-2: the smallest partners alone would leave two groups."""
    angles = np.radians([0, 63, 21, 42])
    members = pa.table({
        "first": [1, 2, 3, 4], "copies": [1] * 4, "block": [0] * 4, "within": [True] * 4, "bucket": [7] * 4, "buckets": [[7]] * 4,
        "vector": np.stack([np.cos(angles), np.sin(angles)], axis=1).tolist(),
    })
    assert _linked(members, 0.93).tolist() == [[1, 2, 3, 4], [1, 1, 1, 1], [1, 1, 2, 2]]


def test_neighbours_reach_the_recall(spark, rows):
    x = matrix(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found: dict[int, list[tuple[int, int, float]]] = {}
    for r in nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for i in range(0, 400, 20):
        scores = np.append(x @ x[i], -np.inf)
        scores[i] = -np.inf
        best = np.lexsort((np.arange(401), -scores))[:10]
        own = sorted(found[i])
        assert [r for r, *_ in own] == list(range(1, 11))
        assert all(s == pytest.approx(float(np.array(rows[v][1]) @ x[i])) for _, v, s in own)
        hits += len({v for _, v, _ in own} & {*best.tolist(), *([404] if 404 in {v for _, v, _ in own} else [])})
    assert hits >= 0.9 * 200


def test_a_common_bucket_and_many_parts_lose_no_pair(spark, monkeypatch):
    """All vectors point almost the same way, so each query meets all of them, in every part of the index."""
    monkeypatch.setattr(vectors, "INDEXED", 50)
    table = spark.range(400).selectExpr("id as vec_id", "array(float(1000 + id), 1f) as embedding", "1 as label")
    found = nearest_neighbours(table.where("vec_id < 120"), table, k=3).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {(i, j + 1, 399 - j) for i in range(120) for j in range(3)}


def test_queries_without_enough_neighbours_and_empty_tables(spark, rows):
    table = spark.createDataFrame(rows[:8], SCHEMA)
    found = nearest_neighbours(table, table, k=20).collect()
    assert len(found) == 8 * 7
    assert nearest_neighbours(table.where("false"), table).count() == 0
    assert nearest_neighbours(table, table.where("false")).count() == 0


def test_vectors_of_different_length_never_meet(spark, rows):
    short = [(1000 + i, r[1][:5], r[2]) for i, r in enumerate(rows[:60])]
    table = spark.createDataFrame([*rows[:100], *short], SCHEMA)
    found = nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=3).collect()
    assert {r.query_id for r in found} == {*range(0, 100, 20), *range(1000, 1060, 20)}
    assert all((r.query_id < 1000) == (r.vec_id < 1000) for r in found)
