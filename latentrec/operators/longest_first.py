"""Exact top-k for all queries over very many candidates, the longest vectors first.

A dot product is at most the product of both lengths.  So candidates are put
into blocks by the length of their vectors.  Every query first meets the longest
ones; the k-th score that it finds there says how short a vector may be and still
enter its list, and the query's vector is sent to no block beyond.  Queries that
reach equally far travel together, so that a block of short vectors is copied only
to those who need it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latentrec.operators.topk import rank_tile, top_k
from latentrec.session import materialize

#: Candidates in a block, queries in one, and scores that a task holds at a time.
CANDIDATES, QUERIES, SCORES = 16_384, 16_384, 1 << 22
#: Room for rounding when a bound is compared with a score.
MARGIN = 1e-9


def _with_length(table: DataFrame) -> DataFrame:
    """``id`` as a long, ``features`` and their ``length``; vectors without a finite length have no score."""
    squares = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    vectors = table.select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<double>").alias("features"))
    return vectors.withColumn("length", F.sqrt(squares)).where("length < double('infinity')")


def _in_blocks(candidates: DataFrame, size: int) -> tuple[DataFrame, list[float]]:
    """Candidates with ``cb``, the number of their block, and each block's greatest length, which never rises.

    Vectors of equal length that are too many for one block are dealt to several by their id.
    """
    n = candidates.count()
    if n == 0:
        return candidates.withColumn("cb", F.lit(0)), []
    shares = [i / math.ceil(n / size) for i in range(1, math.ceil(n / size))]
    bounds = sorted(set(candidates.agg(F.percentile_approx("length", shares, 100_000)).first()[0]), reverse=True) if shares else []
    # Between two bounds lies one level; level 0 has the longest vectors.
    level = F.size(F.filter(F.lit(bounds), lambda b: b > F.col("length"))) if bounds else F.lit(0)
    levelled = candidates.withColumn("level", level)
    found = levelled.groupBy("level").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy("level").collect()
    parts = {r["level"]: math.ceil(r["n"] / (2 * size)) for r in found}
    first = {r["level"]: sum(parts[x] for x in parts if x < r["level"]) for r in found}
    of = lambda values: F.lit([values.get(i, 1) for i in range(max(values) + 1)])[F.col("level")]
    blocks = levelled.withColumn("cb", (of(first) + F.pmod(F.xxhash64("id"), of(parts))).cast("int")).drop("level")
    return blocks, [r["longest"] for r in found for _ in range(parts[r["level"]])]


def _reach(queries: DataFrame, found: DataFrame, longest: list[float], k: int) -> DataFrame:
    """Queries with their k-th score so far, and ``reach``, the number of blocks that may hold a better candidate."""
    kth = found.where(F.col("rank") == k).select(F.col("qid").alias("id"), F.col("score").alias("kth"))
    known = queries.join(kth, "id", "left").fillna(float("-inf"), ["kth"])
    best = F.col("length") * (1 + MARGIN)
    return known.withColumn("reach", F.size(F.filter(F.lit(longest), lambda x: x * best + MARGIN >= F.col("kth"))))


def _tiles(queries: DataFrame, blocks: DataFrame, n_blocks: int, size: int) -> tuple[DataFrame, DataFrame]:
    """Both sides' vectors, copied to each pair of blocks that the second search has to compare."""
    reaches = queries.where("reach > 1").groupBy("reach").count().orderBy("reach").collect()
    # Groups of queries in order of their reach; a reach that very many share takes several.
    start, parts, reached, filled = {}, {}, [], size
    for reach, n in reaches:
        if filled + n > size:
            reached += [reach] * math.ceil(n / size)
            filled, parts[reach] = n, math.ceil(n / size)
        else:
            reached[-1], filled, parts[reach] = reach, filled + n, 1
        start[reach] = len(reached) - parts[reach]
    at = lambda values: F.lit([values.get(i, 1) for i in range(n_blocks + 1)])[F.col("reach")]
    grouped = queries.where("reach > 1").withColumn("qb", (at(start) + F.pmod(F.xxhash64("id"), at(parts))).cast("int"))
    q_tiles = grouped.select("qb", F.explode(F.sequence(F.lit(1), F.col("reach") - 1)).alias("cb"), F.col("id").alias("qid"), "features", "kth")
    first = [int(np.searchsorted(reached, cb, side="right")) for cb in range(n_blocks)]
    needed = blocks.where(F.col("cb") > 0).withColumn("first", F.lit(first)[F.col("cb")]).where(F.col("first") < len(reached))
    c_tiles = needed.select(F.explode(F.sequence(F.col("first"), F.lit(len(reached) - 1))).alias("qb"), "cb", F.col("id").alias("cid"), "features")
    return q_tiles, c_tiles


def top_k_longest_first(
    queries: DataFrame, candidates: DataFrame, k: int, query_col: str = "user_id", cand_col: str = "item_id",
    block: int = CANDIDATES, query_block: int = QUERIES,
) -> DataFrame:
    """For every query vector its ``k`` highest-scoring candidates, in the columns and order of ``top_k``.

    ``queries`` and ``candidates`` are ``(id, features)`` tables with unique ids and
    vectors of one size.  Vectors that are null, or hold a component that is null or
    not finite, take no part.  A query has fewer rows if there are fewer candidates.
    """
    types = [side.schema["id"].dataType.simpleString() for side in (queries, candidates)]
    q = _with_length(queries)
    blocks, longest = _in_blocks(_with_length(candidates), block)
    blocks = materialize(blocks)
    found = top_k(q, blocks.where("cb = 0"), k, "qid", "cid").select("qid", "cid", "score", "rank")
    if len(longest) > 1 and k > 0:
        found = materialize(found)
        q_tiles, c_tiles = _tiles(materialize(_reach(q, found, longest, k)), blocks, len(longest), query_block)

        def compare(qp: pd.DataFrame, cp: pd.DataFrame) -> pd.DataFrame:
            step = max(1, SCORES // max(1, len(cp)))
            ranked = [rank_tile(qp[:0], cp, k)]
            for i in range(0, len(qp), step):
                piece = qp[i : i + step]
                best = rank_tile(piece, cp, k)
                ranked.append(best[best["score"].to_numpy() >= best["qid"].map(piece.set_index("qid")["kth"]).to_numpy()])
            return pd.concat(ranked, ignore_index=True)[["qid", "cid", "score"]]

        more = q_tiles.groupBy("qb", "cb").cogroup(c_tiles.groupBy("qb", "cb")).applyInPandas(compare, "qid long, cid long, score double")
        order = Window.partitionBy("qid").orderBy(F.col("score").desc(), "cid")
        found = found.drop("rank").unionByName(more).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select(F.col("qid").cast(types[0]).alias(query_col), F.col("rank").cast("int").alias("rank"), F.col("cid").cast(types[1]).alias(cand_col), "score")
