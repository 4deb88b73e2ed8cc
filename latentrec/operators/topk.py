"""Exact top-k by dot product, computed tile by tile.

Ranking the best items for a user needs the user's score against every
candidate.  Rather than materialising (user, item) pairs as rows, both sides
are cut into blocks by a hash of their id; every (query block, candidate
block) tile meets in one task, where numpy multiplies the two factor blocks
and keeps only each query's k best.  The per-tile lists are then merged per
query with a ``row_number`` window that Spark limits per group before the
shuffle.

Memory per task is bounded by the tile size (about ``tile * tile`` scores;
with few queries a tile takes proportionally more candidates), whatever the
data size; the data shuffled is ``queries * n_candidate_blocks + candidates
* n_query_blocks`` vectors plus ``k`` rows per query and candidate block.

Ranking: highest score first, equal scores by smaller candidate id.  Scores
are float64 dot products, unclipped.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

_PARTIAL_SCHEMA = StructType([
    StructField("qid", LongType()),
    StructField("cid", LongType()),
    StructField("score", DoubleType()),
    StructField("pos", IntegerType()),
])

DEFAULT_TILE = 2048
# Upper bound on candidates per tile when there are few queries.
MAX_CANDIDATE_TILE = 65536
# A shuffled block of vectors is so many times as wide as a tile of scores, so
# that each vector is copied to fewer blocks.
TILES_PER_BLOCK = 8


def rank_tile(q: pd.DataFrame, c: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of ``c`` for every query of ``q``, by numpy.

    ``q`` has ``qid, features``; ``c`` has ``cid, features``.  Returns
    ``qid, cid, score, pos`` with ``pos`` 1-based, ties by smaller ``cid``.
    Where ``q`` has a column ``seen``, the candidates listed there are left out.
    """
    if q.empty or c.empty or k <= 0:
        return pd.DataFrame({"qid": pd.Series([], dtype="int64"), "cid": pd.Series([], dtype="int64"),
                             "score": pd.Series([], dtype="float64"), "pos": pd.Series([], dtype="int32")})
    c = c.sort_values("cid", kind="stable")
    cids = c["cid"].to_numpy(dtype=np.int64)
    qids = q["qid"].to_numpy(dtype=np.int64)
    qm = np.stack(q["features"].to_numpy()).astype(np.float64, copy=False)
    cm = np.stack(c["features"].to_numpy()).astype(np.float64, copy=False)
    scores = qm @ cm.T
    hidden = np.zeros(scores.shape, dtype=bool)
    if "seen" in q:
        lists = [[] if s is None else s for s in q["seen"]]
        of = np.repeat(np.arange(len(lists)), [len(s) for s in lists])
        hidden[of, np.searchsorted(cids, np.concatenate(lists).astype(np.int64))] = True
        scores[hidden] = -np.inf
    kk = min(k, len(cids))
    if kk < len(cids):
        # k-th largest score per query; every candidate at or above it may rank.
        kth = np.partition(scores, len(cids) - kk, axis=1)[:, len(cids) - kk]
        rows, cols = np.nonzero(scores >= kth[:, None])
    else:
        rows, cols = np.indices(scores.shape).reshape(2, -1)
    vals = scores[rows, cols]
    order = np.lexsort((cols, -vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    first = np.searchsorted(rows, rows, side="left")
    pos = np.arange(len(rows)) - first
    keep = (pos < kk) & ~hidden[rows, cols]
    return pd.DataFrame({
        "qid": qids[rows[keep]],
        "cid": cids[cols[keep]],
        "score": vals[keep],
        "pos": (pos[keep] + 1).astype(np.int32),
    })


def _blocks(n: int, tile: int) -> int:
    return max(1, math.ceil(n / tile))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_col: str = "user_id",
    cand_col: str = "item_id",
    tile: int = DEFAULT_TILE,
    own_k: str | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """For every query vector, its ``k`` highest-scoring candidates.

    ``queries`` and ``candidates`` are ``(id, features)`` tables; ids must be
    unique within each.  Returns ``(query_col, rank INT, cand_col, score
    DOUBLE)`` with ``min(k, candidates)`` rows per query; ids keep their types.
    Vectors with a NaN component have no score and take no part.
    ``own_k`` names a column of ``queries`` with the length of each query's own
    list, 1 to ``k``, so that a single long list does not lengthen the others.

    ``seen`` has pairs ``(query_col, cand_col)``, each once or more; a query's list
    leaves these candidates out, however many they are.  A tile gets only the pairs
    of its own candidates, so a query that has seen nearly all of them makes no
    task larger than others.
    """
    spark = queries.sparkSession
    q = queries.select(F.col("id").cast("long").alias("qid"), F.col("features").cast("array<double>").alias("features"),
                       (F.col(own_k) if own_k else F.lit(k)).cast("int").alias("k"))
    c = candidates.select(F.col("id").cast("long").alias("cid"), F.col("features").cast("array<double>").alias("features"))
    types = [side.schema["id"].dataType.simpleString() for side in (queries, candidates)]
    if k <= 0:
        return _empty(spark, query_col, cand_col, *types)
    # Null must pass: a filter that drops it would hide the error for unknown ids, which have no vector.
    q, c = (side.where(~F.coalesce(F.exists("features", F.isnan), F.lit(False))) for side in (q, c))
    sizes = {r["side"]: r["n"] for r in q.select(F.lit("q").alias("side")).unionByName(
        c.select(F.lit("c").alias("side"))).groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_q, n_c = sizes.get("q", 0), sizes.get("c", 0)
    if n_q == 0 or n_c == 0:
        return _empty(spark, query_col, cand_col, *types)
    # A tile holds about tile * tile scores: with few queries it can take more
    # candidates for the same memory, which saves Python calls per query.
    q_tile = TILES_PER_BLOCK * tile
    c_tile = max(TILES_PER_BLOCK * tile, min(MAX_CANDIDATE_TILE, tile * tile // max(1, min(n_q, tile))))
    # Spread small jobs over the cluster: shrink tiles until there are enough of them.
    cores = spark.sparkContext.defaultParallelism
    while c_tile > 256 and _blocks(n_q, q_tile) * _blocks(n_c, c_tile) < cores:
        c_tile //= 2
    while q_tile > 256 and _blocks(n_q, q_tile) * _blocks(n_c, c_tile) < cores:
        q_tile //= 2
    n_qb, n_cb = _blocks(n_q, q_tile), _blocks(n_c, c_tile)

    # Both sides' block numbers are of one type: an int and a long of equal value go to different partitions.
    q_tiles = q.select(
        F.pmod(F.xxhash64("qid"), F.lit(n_qb)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_cb - 1))).alias("cb"),
        "qid", "features", "k",
    )
    if seen is not None:
        pairs = seen.select(F.col(query_col).cast("long").alias("qid"), F.col(cand_col).cast("long").alias("cid"))
        known = pairs.join(c.select("cid"), "cid", "left_semi")
        known = known.groupBy("qid", F.pmod(F.xxhash64("cid"), F.lit(n_cb)).cast("int").alias("cb")).agg(F.collect_set("cid").alias("seen"))
        q_tiles = q_tiles.join(known, ["qid", "cb"], "left")
    c_tiles = c.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1))).alias("qb"),
        F.pmod(F.xxhash64("cid"), F.lit(n_cb)).cast("int").alias("cb"),
        "cid", "features",
    )

    def per_tile(qp: pd.DataFrame, cp: pd.DataFrame) -> pd.DataFrame:
        step = max(1, tile * tile // max(1, len(cp)))
        ranked = [rank_tile(qp[:0], cp, k).assign(k=0)]
        # Lists of similar length are ranked together, each for the longest among them.
        for _, alike in qp.groupby(np.ceil(np.log2(qp["k"].clip(lower=1)))):
            for i in range(0, len(alike), step):
                piece = alike[i : i + step]
                best = rank_tile(piece, cp, int(piece["k"].max()))
                best["k"] = best["qid"].map(piece.set_index("qid")["k"])
                ranked.append(best[best["pos"] <= best["k"]])
        return pd.concat(ranked, ignore_index=True)

    partial = (
        q_tiles.groupBy("qb", "cb")
        .cogroup(c_tiles.groupBy("qb", "cb"))
        .applyInPandas(per_tile, schema=StructType([*_PARTIAL_SCHEMA, StructField("k", IntegerType())]))
    )
    if n_cb == 1:
        ranked = partial.withColumnRenamed("pos", "rank")
    else:
        w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("cid").asc())
        ranked = partial.withColumn("rank", F.row_number().over(w)).where((F.col("rank") <= k) & (F.col("rank") <= F.col("k")))
    return ranked.select(
        F.col("qid").cast(types[0]).alias(query_col),
        F.col("rank").cast("int").alias("rank"),
        F.col("cid").cast(types[1]).alias(cand_col),
        F.col("score"),
    )


def _empty(spark, query_col: str, cand_col: str, query_type: str, cand_type: str) -> DataFrame:
    return spark.createDataFrame([], f"{query_col} {query_type}, rank int, {cand_col} {cand_type}, score double")


def asked_vectors(model_side: DataFrame, ids: DataFrame, col: str, on_unknown: str = "error") -> DataFrame:
    """The vectors of the distinct ids asked in ``ids[col]``.

    ``on_unknown='error'`` fails the job on a null id or an id without a
    vector, naming it; ``'drop'`` leaves such ids out.
    """
    asked = ids.select(F.col(col).cast("long").alias("id")).distinct()
    if on_unknown == "drop":
        return model_side.join(asked.where(F.col("id").isNotNull()), "id", "left_semi")
    if on_unknown != "error":
        raise ValueError(f"on_unknown must be 'error' or 'drop', not {on_unknown!r}")
    found = asked.join(model_side.select("id", F.col("features").alias("__f")), "id", "left")
    message = F.concat(F.lit(f"{col} unknown to the model: "), F.coalesce(F.col("id").cast("string"), F.lit("NULL")))
    return found.where(F.when(F.col("__f").isNotNull(), F.lit(True)).otherwise(F.raise_error(message))).select(
        F.col("id").try_cast(model_side.schema["id"].dataType).alias("id"), F.col("__f").alias("features")
    )


def top_k_for_one(
    model_side: DataFrame, value: int, candidates: DataFrame, k: int, query_col: str, cand_col: str, on_unknown: str = "error"
) -> DataFrame:
    """The ``k`` best candidates for one id, in the columns and order of ``top_k``.

    The id's vector is looked up first; then one scan scores the candidates and
    keeps the best ``k`` of each task, without a shuffle of the others.  An id
    without a vector raises ``LookupError``, or has no rows if ``on_unknown`` is
    ``'drop'``.
    """
    asked = model_side.where(F.col("id") == value).select("features").first()
    if asked is None:
        if on_unknown == "drop":
            return _empty(model_side.sparkSession, query_col, cand_col, "int", "int")
        raise LookupError(f"{query_col} {value} has no vector in the model")
    score = reduce(add, (F.get("features", F.lit(i)) * F.lit(x) for i, x in enumerate(asked["features"])))
    scored = candidates.select(F.col("id").cast("int").alias(cand_col), score.cast("double").alias("score"))
    order = [F.col("score").desc(), F.col(cand_col).asc()]
    best = scored.where(F.col("score").isNotNull() & ~F.isnan("score")).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return best.select(F.lit(value).cast("int").alias(query_col), rank.alias("rank"), cand_col, "score")


def top_items_for_users(model, users: DataFrame, k: int, tile: int = DEFAULT_TILE, on_unknown: str = "error") -> DataFrame:
    """Top ``k`` items for the users asked in ``users.user_id``; see ``asked_vectors`` for unknown ids."""
    return top_k(asked_vectors(model.users, users, "user_id", on_unknown), model.items, k, "user_id", "item_id", tile)


def top_users_for_items(model, items: DataFrame, k: int, tile: int = DEFAULT_TILE, on_unknown: str = "error") -> DataFrame:
    """Top ``k`` users for the items asked in ``items.item_id``; see ``asked_vectors`` for unknown ids."""
    return top_k(asked_vectors(model.items, items, "item_id", on_unknown), model.users, k, "item_id", "user_id", tile)


def top_items_all_users(model, k: int = 10, tile: int = DEFAULT_TILE) -> DataFrame:
    """Top ``k`` items for every user of the model."""
    return top_k(model.users, model.items, k, "user_id", "item_id", tile)


def top_users_all_items(model, k: int = 10, tile: int = DEFAULT_TILE) -> DataFrame:
    """Top ``k`` users for every item of the model."""
    return top_k(model.items, model.users, k, "item_id", "user_id", tile)
