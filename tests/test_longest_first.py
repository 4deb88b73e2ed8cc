"""The search that meets the longest vectors first, against numpy and the tiled search."""

from __future__ import annotations

import numpy as np
import pytest

from latentrec.operators import longest_first
from latentrec.operators.longest_first import top_k_longest_first


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, features array<double>")


@pytest.fixture(scope="module")
def sides():
    rng = np.random.default_rng(3)
    lengths = rng.lognormal(0, 1.0, 3_000)
    candidates = np.round(rng.normal(size=(3_000, 4)) * lengths[:, None] * 64) / 64
    candidates[2_000:2_600] = candidates[5]  # many equal vectors, so scores tie
    queries = np.round(rng.normal(size=(150, 4)) * 64) / 64
    queries[7] = 0
    return queries, candidates


def test_equals_all_scores(spark, sides):
    queries, candidates = sides
    rows = top_k_longest_first(table(spark, queries), table(spark, candidates, 2**33), 10, block=200, query_block=40).collect()
    found = {(r["user_id"], r["rank"]): (r["item_id"] - 2**33, r["score"]) for r in rows}
    scores = queries @ candidates.T
    assert len(found) == len(rows) == 1_500
    for i, row in enumerate(scores):
        best = np.lexsort((np.arange(len(row)), -row))[:10]
        assert [found[i, n + 1] for n in range(10)] == [(j, row[j]) for j in best]


def test_most_blocks_are_left_out(spark, sides):
    queries, candidates = sides
    blocks, longest = longest_first._in_blocks(longest_first._with_length(table(spark, candidates)), 200)
    assert longest == sorted(longest, reverse=True) and max(r["count"] for r in blocks.groupBy("cb").count().collect()) <= 500
    q = longest_first._with_length(table(spark, queries))
    found = longest_first.top_k(q, blocks.where("cb = 0"), 10, "qid", "cid")
    q_tiles, c_tiles = longest_first._tiles(longest_first._reach(q, found, longest, 10), blocks, len(longest), 40)
    assert q_tiles.count() < 0.5 * len(queries) * len(longest)
    assert c_tiles.count() < 0.7 * len(candidates) * 4


def test_odd_vectors_and_empty_sides(spark):
    odd = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0])], "id int, features array<double>")
    rows = top_k_longest_first(odd, odd, 3).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 5.0)]
    assert top_k_longest_first(odd.where("false"), odd, 3).count() == top_k_longest_first(odd, odd.where("false"), 3).count() == 0
