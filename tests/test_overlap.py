"""Overlapping sets against all pairs.  The memberships are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from latentrec.operators.overlap import most_overlapping


def all_pairs(rows: set[tuple], k: int) -> set[tuple]:
    likers, found = defaultdict(set), set()
    for film, user in rows:
        likers[film].add(user)
    for a, x in likers.items():
        scored = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in likers.items() if a != b and x & y)
        found |= {(a, rank, b, n, -s) for rank, (s, b, n) in enumerate(scored[:k], 1)}
    return found


@pytest.mark.parametrize("active_from", [5, 60, 10**6])
def test_overlaps_equal_all_pairs_with_very_active_users(spark, active_from):
    draw = np.random.default_rng(2)
    rows = {(int(f), int(u)) for f, u in zip(draw.integers(0, 150, 500), draw.integers(0, 120, 500), strict=True)}
    # Two users like nearly everything, and some films have no other likers.
    rows |= {(f, 1000) for f in range(200)} | {(f, 1001) for f in range(0, 220, 2)} | {(500, 7777)}
    table = spark.createDataFrame([*rows, *list(rows)[:50], (None, 1), (3, None)], "item_id long, user_id long")
    found = most_overlapping(table, 7, active_from=active_from, block=16).collect()
    expected = all_pairs(rows, 7)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_members(spark):
    assert most_overlapping(spark.createDataFrame([], "item_id long, user_id long")).count() == 0


def test_the_films_of_one_user_are_paired_in_many_tasks(spark):
    from latentrec.operators.overlap import _paired

    rows = spark.range(300).selectExpr("7L as m", "id as a", "300L as sets")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        met = _paired(rows, 50)
        assert met.count() == 300 * 299 // 2
        plan = met._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # User and both blocks are the key of the join, so each two blocks meet in a task of their own.
    assert re.search(r"Join \[(m#\w+, )?x#\w+, y#\w+\]", plan), plan


def test_pairs_are_dealt_once_for_their_ranking(spark):
    table = spark.range(40).selectExpr("id % 8 as item_id", "id % 5 as user_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = most_overlapping(table, 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # From the ranking down to where its rows were dealt, there is one exchange, by the set alone.
    above = plan[: plan.index("Union")]
    assert re.findall(r"Exchange hashpartitioning\(([^)]*)\)", above) == re.findall(r"Exchange hashpartitioning\((a#\w+, \d+)\)", above)
    assert above.count("Exchange") == 1, plan
