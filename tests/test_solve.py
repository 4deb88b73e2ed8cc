"""Least squares against fixed factors, compared with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from latentrec.operators import solve
from latentrec.operators.factors import FactorModel


@pytest.mark.parametrize(("rank", "per_sum"), [(4, 100_000), (100, 100_000), (100, 50)])
def test_users_solve_their_normal_equations(spark, monkeypatch, rank, per_sum):
    monkeypatch.setattr(solve, "RATINGS_PER_SUM", per_sum)
    monkeypatch.setattr(solve, "ENTRIES", 50_000)
    rng = np.random.default_rng(1)
    films = rng.normal(size=(300, rank))
    # User 0 has rated every film, the others a few.
    pairs = [(0, i) for i in range(300)] + [(u, int(i)) for u in range(1, 40) for i in rng.choice(300, u % 7 + 1, replace=False)]
    rated = [(u, i, float(rng.integers(1, 11)) / 2) for u, i in pairs]
    ratings = spark.createDataFrame(rated, "user_id long, item_id long, rating double")
    fixed = spark.createDataFrame([(i, y.tolist()) for i, y in enumerate(films)], "id long, features array<double>")
    users = solve.solve_side(ratings, fixed, "user_id", "item_id", rank, 0.1)
    found = {r["id"]: r for r in users.collect()}
    assert len(found) == 40
    for user, row in found.items():
        own = [(films[i], r) for u, i, r in rated if u == user]
        y, b = np.array([v for v, _ in own]), np.array([r for _, r in own])
        expected = np.linalg.solve(y.T @ y + 0.1 * len(own) * np.eye(rank), y.T @ b)
        assert row["n"] == len(own) and np.allclose(row["features"], expected, atol=1e-9)
    model = FactorModel(users=users.select("id", "features"), items=fixed, rank=rank)
    worst = solve.user_gradients(ratings, model, 0.1).collect()
    assert len(worst) == 40 and max(r["max_abs_grad"] for r in worst) < 1e-9
