"""Registered jobs without an exact SQL statement, checked by their laws at sf0.01."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from latentrec.functions.parsing import strict_rating_fields
from latentrec.operators import solve
from latentrec.plans import exports, feed, models, serving
from tests.frames import duckdb_rows

FIRST = """WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (
  PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) rn FROM rating_feed) WHERE rn = 1)"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return os.path.join(data_root, request.param)


def test_approx_counts_within_bounds(spark, sf):
    approx = feed.approx_distinct_users(spark, sf).first()["n_users_approx"]
    _, [(exact,)] = duckdb_rows(FIRST + " SELECT count(DISTINCT user_id) FROM events WHERE user_id IS NOT NULL", sf)
    assert abs(approx - exact) <= 0.05 * exact
    daily = {r["day"]: r["n_users_approx"] for r in feed.approx_daily_active_users(spark, sf).collect()}
    _, rows = duckdb_rows(FIRST + """ SELECT CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT user_id)
                                     FROM events WHERE user_id IS NOT NULL GROUP BY 1""", sf)
    assert set(daily) == {d for d, _ in rows}
    for day, n in rows:
        assert daily[day] == n if n < 100 else abs(daily[day] - n) <= 0.05 * n
    pairs = exports.approx_distinct_pairs(spark, sf).first()
    exact_pairs = exports.strict_ratings(spark, sf).select("user_id", "item_id").distinct().count()
    assert abs(pairs["n_pairs_approx"] - exact_pairs) <= 0.05 * exact_pairs
    assert pairs["n_lines"] == exports.strict_ratings(spark, sf).count()


def test_mips_recall_and_scores(spark, sf):
    exact = serving.top_items_all_users(spark, sf)
    approx = serving.approx_top_items_mips(spark, sf).cache()
    m = serving.stored_model(spark, sf)
    n_users = m.users.count()
    hits = approx.join(exact.select("user_id", "item_id"), ["user_id", "item_id"]).count()
    assert hits / (10 * n_users) >= 0.9
    full = approx.groupBy("user_id").count().where("count = 10").count()
    assert full >= 0.95 * n_users
    assert approx.groupBy("user_id", "item_id").count().where("count > 1").count() == 0
    check = approx.join(m.users.withColumnRenamed("id", "user_id").withColumnRenamed("features", "x"), "user_id") \
        .join(m.items.withColumnRenamed("id", "item_id").withColumnRenamed("features", "y"), "item_id")
    err = check.select(F.abs(F.col("score") - F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)).alias("e"))
    assert err.agg(F.max("e")).first()[0] < 1e-9


def test_bulk_float32_tolerance(spark, sf):
    exact = {(r["user_id"], r["rank"]): (r["item_id"], r["score"]) for r in serving.top_items_all_users(spark, sf).collect()}
    bulk = serving.top_items_bulk_float32(spark, sf).collect()
    tenth = {u: s for (u, k), (_, s) in exact.items() if k == 10}
    assert len(bulk) == len(exact)
    by_user = {}
    for r in bulk:
        item, score = exact[(r["user_id"], r["rank"])]
        assert abs(r["score"] - score) <= 1e-5
        listed = {i for (u, _), (i, _) in exact.items() if u == r["user_id"]}
        if r["item_id"] not in listed:
            m = serving.stored_model(spark, sf)
            x = m.users.where(F.col("id") == r["user_id"]).first()["features"]
            y = m.items.where(F.col("id") == r["item_id"]).first()["features"]
            assert abs(sum(a * b for a, b in zip(x, y)) - tenth[r["user_id"]]) <= 1e-5
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["item_id"], r["score"]))
    for rows in by_user.values():
        rows.sort()
        assert len({i for _, i, _ in rows}) == len(rows)
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))


def test_export_lines_read_back(spark, sf):
    out = feed.export_feed_as_rating_lines(spark, sf)
    parsed = out.select("user_id", "item_id", strict_rating_fields(F.col("line")).alias("p"))
    assert parsed.where(~F.col("p.ok")).count() == 0
    assert parsed.where((F.col("p.user_id") != F.col("user_id")) | (F.col("p.item_id") != F.col("item_id"))).count() == 0
    current = models.feed_ratings(spark, sf)
    back = parsed.select("user_id", "item_id", F.col("p.rating").alias("rating"))
    assert back.exceptAll(current.select("user_id", "item_id", "rating")).count() == 0


def test_recommend_new_users_uses_folded_factors(spark, sf):
    recs = models.recommend_new_users(spark, sf)
    folded = models.fold_in_users(spark, sf)
    assert recs.select("user_id").distinct().count() == folded.count()
    assert recs.groupBy("user_id").count().where("count != 10").count() == 0


def test_fold_in_users_matches_numpy(spark, sf):
    import numpy as np

    got = {r["user_id"]: (r["n_ratings"], np.array(r["features"])) for r in models.fold_in_users(spark, sf).collect()}
    m = serving.stored_model(spark, sf)
    y = {r["id"]: np.array(r["features"]) for r in m.items.collect()}
    known_users = {r["id"] for r in m.users.collect()}
    per_user = {}
    for r in models.feed_ratings(spark, sf).collect():
        if r["item_id"] in y and r["user_id"] not in known_users:
            per_user.setdefault(r["user_id"], []).append((r["item_id"], r["rating"]))
    assert set(got) == set(per_user)
    for u, rated in per_user.items():
        a = sum(np.outer(y[i], y[i]) for i, _ in rated) + 0.1 * len(rated) * np.eye(5)
        b = sum(v * y[i] for i, v in rated)
        assert got[u][0] == len(rated)
        np.testing.assert_allclose(got[u][1], np.linalg.solve(a, b), rtol=1e-8, atol=1e-10)
