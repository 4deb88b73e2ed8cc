"""Exact top-k and scoring on a toy model, and tiling against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from latentrec.operators import topk
from latentrec.operators.factors import FactorModel
from latentrec.operators.mips import exact_top_k_pruned
from latentrec.plans.serving import similar_items


@pytest.fixture(scope="module")
def toy(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "id int, features array<double>")
    items = spark.createDataFrame(
        [(10, [4.0, 1.0]), (20, [2.0, 3.0]), (30, [-1.0, 5.0]), (40, [4.0, 2.0])], "id int, features array<double>"
    )
    return FactorModel(users, items, 2)


def ranked(df, key, other):
    out = {}
    for r in df.orderBy(key, "rank").collect():
        out.setdefault(r[key], []).append(r[other])
    return out


def test_top_items(toy, spark):
    asked = spark.createDataFrame([(1,), (3,), (9,), (None,)], "user_id int")
    got = ranked(topk.top_items_for_users(toy, asked, 2, on_unknown="drop"), "user_id", "item_id")
    assert got == {1: [10, 40], 3: [40, 10]}
    with pytest.raises(Exception, match="user_id unknown to the model: (9|NULL)"):
        topk.top_items_for_users(toy, asked, 2).collect()
    got = ranked(topk.top_items_for_users(toy, spark.createDataFrame([(2,)], "user_id int"), 10), "user_id", "item_id")
    assert got == {2: [30, 20, 40, 10]}
    assert topk.top_items_for_users(toy, asked, 0, on_unknown="drop").count() == 0


def test_top_users(toy, spark):
    asked = spark.createDataFrame([(30,)], "item_id int")
    assert ranked(topk.top_users_for_items(toy, asked, 2), "item_id", "user_id") == {30: [2, 3]}


def brute_force(u, i, k):
    s = u[:, 1:] @ i[:, 1:].T
    out = {}
    for row, uid in enumerate(u[:, 0].astype(int)):
        order = sorted(range(len(i)), key=lambda c: (-s[row, c], i[c, 0]))[:k]
        out[uid] = [(int(i[c, 0]), s[row, c]) for c in order]
    return out


@pytest.mark.parametrize("tile", [3, 7, 1000])
def test_tiles_match_brute_force(spark, tile):
    rng = np.random.default_rng(5)
    # Coarse values make exact ties common; repeated vectors tie exactly.
    u = np.column_stack([np.arange(40), rng.integers(-3, 4, size=(40, 3))]).astype(float)
    i = np.column_stack([np.arange(100, 160), rng.integers(-3, 4, size=(60, 3))]).astype(float)
    i[5, 1:] = i[6, 1:]
    def to_df(a):
        return spark.createDataFrame([(int(r[0]), [float(x) for x in r[1:]]) for r in a], "id int, features array<double>")

    model = FactorModel(to_df(u), to_df(i), 3)
    got = {}
    for r in topk.top_items_all_users(model, 7, tile=tile).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["item_id"], r["score"]))
    assert got == brute_force(u, i, 7)


def test_report_text(toy, spark, tmp_path):
    from latentrec.operators import reports

    titles = spark.createDataFrame([(10, "Ten"), (20, "Twenty")], "item_id int, title string")
    asked = spark.createDataFrame([(3,)], "user_id int")
    rows = reports.user_report(topk.top_items_for_users(toy, asked, 3), titles)
    reports.write_report_text(rows, "recommendations for user 3", str(tmp_path / "r"))
    lines = [r["value"] for r in spark.read.text(str(tmp_path / "r")).collect()]
    assert lines == [
        "recommendations for user 3",
        "user: 3, recommended movie: , rating: 6.0000",
        "user: 3, recommended movie: Ten, rating: 5.0000",
        "user: 3, recommended movie: Twenty, rating: 5.0000",
    ]


def test_pruned_exact_search_matches_brute_force(spark):
    from latentrec.operators.mips import exact_top_k_pruned

    rng = np.random.default_rng(9)
    # Coarse values make exact ties common, also at the cut-off.
    u = np.column_stack([np.arange(60), rng.integers(-3, 4, size=(60, 3))]).astype(float)
    i = np.column_stack([np.arange(500, 620), rng.integers(-3, 4, size=(120, 3))]).astype(float)

    def to_df(a):
        return spark.createDataFrame([(int(r[0]), [float(x) for x in r[1:]]) for r in a], "id int, features array<double>")

    got = {}
    for r in exact_top_k_pruned(to_df(u), to_df(i), 3, 7, n_clusters=8, n_probe=2).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["item_id"], r["score"]))
    assert got == brute_force(u, i, 7)


def test_one_query_many_candidate_tiles(spark):
    rng = np.random.default_rng(21)
    u = np.array([[7, 1.0, -2.0, 0.5]])
    i = np.column_stack([np.arange(3000), rng.integers(-4, 5, size=(3000, 3))]).astype(float)

    def to_df(a):
        return spark.createDataFrame([(int(r[0]), [float(x) for x in r[1:]]) for r in a], "id int, features array<double>")

    model = FactorModel(to_df(u), to_df(i), 3)
    got = [(r["item_id"], r["score"]) for r in topk.top_items_all_users(model, 25, tile=16).orderBy("rank").collect()]
    assert got == brute_force(u, i, 25)[7]


def test_a_vector_with_nan_does_not_shorten_lists(spark):
    side = "id int, features array<double>"
    users = spark.createDataFrame([(1, [1.0]), (2, [2.0])], side)
    items = spark.createDataFrame([(1, [float("nan")]), (2, [1.0]), (3, [2.0]), (4, [3.0])], side)
    rows = topk.top_k(users, items, 2).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.item_id) for r in rows] == [(1, 4), (1, 3), (2, 4), (2, 3)]


def test_ids_beyond_32_bits(toy, spark):
    asked = spark.createDataFrame([(2**40,)], "user_id long")
    assert topk.top_items_for_users(toy, asked, 2, on_unknown="drop").count() == 0
    vectors = spark.createDataFrame([(2**40, [1.0])], "id long, features array<double>")
    items = spark.createDataFrame([(2, [1.0])], "id int, features array<double>")
    assert topk.top_k(vectors, items, 2).first().user_id == 2**40


def test_similar_items_equal_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    stored = spark.read.parquet(f"{data_dir}/item_vectors.parquet").where("model = 'als_r5_v1'").collect()
    ids = np.array([r.item_id for r in stored])
    vectors = np.array([r.features for r in stored])
    vectors, ids = vectors[vectors.any(axis=1)], ids[vectors.any(axis=1)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    got = similar_items(spark, data_dir).orderBy("item_id", "rank").toPandas()
    assert len(got) == 10 * len(ids) and (got["item_id"] != got["similar_item_id"]).all()
    best = -np.sort(-cosines, axis=1)[np.argsort(ids), :10]
    assert np.allclose(got["similarity"].to_numpy().reshape(-1, 10), best, atol=1e-12)


def test_one_id_is_ranked_as_in_a_table_of_ids(spark):
    items = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(50)] + [(99, [float("nan"), 1.0])], "id int, features array<double>")
    users = spark.createDataFrame([(1, [1.0, 0.5]), (2, [-1.0, 2.0])], "id int, features array<double>")
    one = topk.top_k_for_one(users, 2, items, 9, "user_id", "item_id")
    assert one.collect() == topk.top_k(users.where("id = 2"), items, 9).orderBy("rank").collect()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Python" not in plan and "Pandas" not in plan
    assert topk.top_k_for_one(users, 3_000_000_000, items, 9, "user_id", "item_id", on_unknown="drop").count() == 0
    with pytest.raises(LookupError):
        topk.top_k_for_one(users, 3, items, 9, "user_id", "item_id")


def test_each_query_has_a_list_of_its_own_length(spark):
    items = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(600)], "id int, features array<double>")
    users = spark.createDataFrame([(i, [1.0, float(i)], k) for i, k in enumerate([1, 5, 300, 2])], "id int, features array<double>, k int")
    own = {tuple(r) for r in topk.top_k(users, items, 300, own_k="k").collect()}
    lengths = {r.id: r.k for r in users.collect()}
    assert own == {tuple(r) for r in topk.top_k(users, items, 300).collect() if r["rank"] <= lengths[r.user_id]}


def test_unseen_candidates_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    users = [(i, draw.integers(-4, 5, 3).astype(float).tolist()) for i in range(40)]
    items = [(2**40 + i, draw.integers(-4, 5, 3).astype(float).tolist()) for i in range(60)]
    # User 0 has seen all films, user 1 all but three, the others a few of them, some twice; film 5 is in no model.
    seen = [(0, i) for i, _ in items] + [(1, i) for i, _ in items[3:]] + [(u, items[(7 * u + j) % 60][0]) for u in range(2, 40) for j in range(u % 9)]
    pairs = spark.createDataFrame([*seen, *seen[200:], (3, 5), (99, items[0][0])], "user_id long, item_id long")
    asked, films = (spark.createDataFrame(x, "id long, features array<double>") for x in (users, items))
    expected = set()
    for u, x in users:
        scored = sorted((-float(np.dot(x, y)), i) for i, y in items if (u, i) not in set(seen))
        expected |= {(u, rank, i, -s) for rank, (s, i) in enumerate(scored[:10], 1)}
    for tile in (2048, 16):
        found = topk.top_k(asked, films, 10, tile=tile, seen=pairs).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_tiles_meet_in_many_partitions(spark):
    draw = np.random.default_rng(9)
    users, items = (spark.createDataFrame([(i, draw.integers(-9, 10, 4).astype(float).tolist()) for i in range(n)], "id int, features array<double>") for n in (90, 700))
    expected = {tuple(r) for r in topk.top_k(users, items, 5).collect()}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        found = {tuple(r) for r in topk.top_k(users, items, 5, tile=16).collect()}
        pruned = {tuple(r) for r in exact_top_k_pruned(users, items, 4, 5, n_clusters=6, n_probe=2, tile=16).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    scores = np.array([r.features for r in users.collect()]) @ np.array([r.features for r in items.collect()]).T
    brute = {(u, rank + 1, int(i), float(row[i])) for u, row in enumerate(scores) for rank, i in enumerate(np.lexsort((np.arange(700), -row))[:5])}
    assert expected == found == pruned == brute
