"""ALS training by its invariants, hold-out quality, and stored-model round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest

from latentrec.operators import solve
from latentrec.plans.exports import strict_ratings


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    return strict_ratings(spark, data_dir).select("user_id", "item_id", "rating").cache()


def test_fold_in_matches_numpy(spark):
    from latentrec.operators.factors import FactorModel

    rng = np.random.default_rng(3)
    y = rng.normal(size=(6, 3))
    items = spark.createDataFrame([(i, [float(v) for v in y[i]]) for i in range(6)], "id bigint, features array<double>")
    users = spark.createDataFrame([(100, [0.0, 0.0, 0.0])], "id bigint, features array<double>")
    model = FactorModel(users, items, 3)
    rows = [(1, 0, 4.0), (1, 2, 3.0), (1, 5, 1.0), (2, 1, 5.0), (100, 3, 2.0), (1, 9, 5.0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    got = {r["user_id"]: (r["n_ratings"], np.array(r["features"])) for r in solve.fold_in(ratings, model, "user", 0.1).collect()}
    assert set(got) == {1, 2}
    for uid in (1, 2):
        mine = [(i, r) for u, i, r in rows if u == uid and i < 6]
        a = sum(np.outer(y[i], y[i]) for i, _ in mine) + 0.1 * len(mine) * np.eye(3)
        b = sum(r * y[i] for i, r in mine)
        assert got[uid][0] == len(mine)
        np.testing.assert_allclose(got[uid][1], np.linalg.solve(a, b), rtol=1e-9, atol=1e-12)


def test_sweeps_match_numpy(spark):
    rng = np.random.default_rng(11)
    n_u, n_i, r = 5, 4, 2
    y0 = rng.normal(size=(n_i, r))
    cells = [(u, i, float(rng.integers(1, 6))) for u in range(n_u) for i in range(n_i) if (u + i) % 3]
    ratings = spark.createDataFrame(cells, "user_id bigint, item_id bigint, rating double")
    items = spark.createDataFrame([(i, [float(v) for v in y0[i]]) for i in range(n_i)], "id bigint, features array<double>")
    users, new_items = solve.alternating_sweeps(ratings, items, r, 0.1, 2)

    y = y0.copy()
    x = np.zeros((n_u, r))
    for _ in range(2):
        for u in range(n_u):
            mine = [(i, v) for uu, i, v in cells if uu == u]
            x[u] = np.linalg.solve(sum(np.outer(y[i], y[i]) for i, _ in mine) + 0.1 * len(mine) * np.eye(r), sum(v * y[i] for i, v in mine))
        for i in range(n_i):
            mine = [(u, v) for u, ii, v in cells if ii == i]
            y[i] = np.linalg.solve(sum(np.outer(x[u], x[u]) for u, _ in mine) + 0.1 * len(mine) * np.eye(r), sum(v * x[u] for u, v in mine))
    for row in users.collect():
        np.testing.assert_allclose(row["features"], x[row["id"]], rtol=1e-9, atol=1e-12)
    for row in new_items.collect():
        np.testing.assert_allclose(row["features"], y[row["id"]], rtol=1e-9, atol=1e-12)
