"""Per-id least squares against fixed factors of the other side.

Fold-in, warm-start sweeps and optimality checks all need, for each user
(or item), the weighted-lambda normal equations over its ratings:

    (sum_i y_i y_i^T + lambda * n * I) x = sum_i r_i y_i

At low rank the sums are plain JVM aggregates, one per entry of the upper
triangle and of the right-hand side, so Spark combines them map-side and a
heavily rated id costs no more shuffle than any other.  At high rank that would
make thousands of aggregates; there a task multiplies the factors of an id's
ratings as one matrix, ids with very many ratings are dealt to several tasks,
and the partial sums of these are added.  The final rank-by-rank solve runs in
Python: an Arrow-batched pandas UDF hands numpy a stack of small systems per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from latentrec.session import materialize

#: Rank up to which the sums are one aggregate for each entry.
AGGREGATED_RANK = 16
#: Ratings of one id that a task adds up; an id with more is dealt to several tasks.
RATINGS_PER_SUM = 100_000
#: Entries of partial sums that a task hands over at a time.
ENTRIES = 1 << 21


@F.pandas_udf(ArrayType(DoubleType()))
def solve_systems(gram: pd.Series, rhs: pd.Series) -> pd.Series:
    """Solve one dense symmetric system per row: ``gram`` is row-major r*r, ``rhs`` has r entries."""
    if len(gram) == 0:
        return pd.Series([], dtype=object)
    b = np.stack(rhs.to_numpy()).astype(np.float64)
    r = b.shape[1]
    a = np.stack(gram.to_numpy()).astype(np.float64).reshape(-1, r, r)
    x = np.linalg.solve(a, b[..., None])[..., 0]
    return pd.Series(list(x))


def normal_equations(rated: DataFrame, key: str, rank: int, reg: float) -> DataFrame:
    """Per ``key``: ``n``, the regularised Gram matrix (row-major) and the right-hand side.

    ``rated`` holds ``key``, ``rating`` and ``other`` (the fixed factors of
    the rated counterpart).
    """
    if rank > AGGREGATED_RANK:
        return _summed_as_arrays(rated, key, rank, reg)
    y = F.col("other")
    sums = [F.count(F.lit(1)).alias("n")]
    for j in range(rank):
        for l in range(j, rank):
            sums.append(F.sum(y[j] * y[l]).alias(f"g_{j}_{l}"))
    for j in range(rank):
        sums.append(F.sum(F.col("rating") * y[j]).alias(f"b_{j}"))
    agg = rated.groupBy(key).agg(*sums)
    entries = []
    for j in range(rank):
        for l in range(rank):
            g = F.col(f"g_{min(j, l)}_{max(j, l)}")
            entries.append(g + F.lit(reg) * F.col("n") if j == l else g)
    return agg.select(
        key, "n",
        F.array(*entries).alias("gram"),
        F.array(*[F.col(f"b_{j}") for j in range(rank)]).alias("rhs"),
    )


def _summed_as_arrays(rated: DataFrame, key: str, rank: int, reg: float) -> DataFrame:
    """``normal_equations`` by matrix products within tasks; ratings without a ``key`` or a rating take no part."""
    rated = rated.where(F.col(key).isNotNull() & F.col("rating").isNotNull())
    counts = rated.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    busy = counts.where(F.col("n") > RATINGS_PER_SUM).select(key, F.ceil(F.col("n") / RATINGS_PER_SUM).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("other", "rating"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = rated.join(busy, key, "left").select(F.col(key).alias("key"), part.alias("part"), F.col("rating").cast("double"), F.col("other").cast("array<double>"))
    dealt = dealt.repartition("key", "part").sortWithinPartitions("key")
    sums = dealt.mapInArrow(lambda batches: _partial_sums(batches, rank), f"key {rated.schema[key].dataType.simpleString()}, n long, sums array<double>")
    once = sums.join(busy.select(F.col(key).alias("key")), "key", "left_anti")
    # Few ids have several partial sums; only these are taken apart and added entry by entry.
    entries = sums.join(busy.select(F.col(key).alias("key")), "key", "left_semi").select("key", "n", F.posexplode("sums").alias("at", "x"))
    added = entries.groupBy("key", "at").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).groupBy("key").agg(
        F.max("n").alias("n"), F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda e: e["x"]).alias("sums")
    )
    diagonal = lambda x, i: x + F.when(i % (rank + 1) == 0, F.lit(reg) * F.col("n")).otherwise(0.0)
    return once.unionByName(added).select(
        F.col("key").alias(key), "n",
        F.transform(F.slice("sums", 1, rank * rank), diagonal).alias("gram"),
        F.slice("sums", rank * rank + 1, rank).alias("rhs"),
    )


def _partial_sums(batches: Iterator[pa.RecordBatch], rank: int) -> Iterator[pa.RecordBatch]:
    """Each key's number of ratings, Gram matrix and right-hand side, of rows that come in the order of keys."""
    done: list[tuple[object, int, np.ndarray]] = []

    def handed_over(rows: list[tuple[object, int, np.ndarray]]) -> pa.RecordBatch:
        keys, sizes, sums = zip(*rows, strict=True)
        flat = pa.array(np.concatenate(sums))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (rank * rank + rank)), flat)
        return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(sizes, pa.int64()), lists], ["key", "n", "sums"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key_type = batch["key"].type
        keys = batch["key"].to_numpy(zero_copy_only=False)
        y = batch["other"].flatten().to_numpy(zero_copy_only=False).reshape(-1, rank)
        b = batch["rating"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        for first, last in zip(starts, [*starts[1:], len(keys)], strict=True):
            own = y[first:last]
            sums = np.concatenate([(own.T @ own).ravel(), b[first:last] @ own])
            if done and done[-1][0] == keys[first]:
                sums, before = sums + done[-1][2], done.pop()[1]
            else:
                before = 0
            done.append((keys[first], before + int(last - first), sums))
            if len(done) > 1 and len(done) * len(sums) > ENTRIES:
                # The last key may go on in the next batch.
                yield handed_over(done[:-1])
                del done[:-1]
    if done:
        yield handed_over(done)


@F.pandas_udf(DoubleType())
def largest_gradient(gram: pd.Series, rhs: pd.Series, n: pd.Series, x: pd.Series) -> pd.Series:
    """The largest absolute component of ``(gram x - rhs) / n`` in each row."""
    return pd.Series([np.abs(g.reshape(len(v), -1) @ v - b).max() / m for g, b, m, v in zip(gram, rhs, n, x, strict=True)], dtype="float64")


def solve_side(ratings: DataFrame, fixed: DataFrame, solve_for: str, fixed_key: str, rank: int, reg: float) -> DataFrame:
    """New factors for every ``solve_for`` id with ratings against known ``fixed`` factors.

    ``ratings`` has ``user_id, item_id, rating``; ``fixed`` has ``id,
    features`` for the ``fixed_key`` side.  Returns ``(id, n, features)``.
    """
    f = fixed.select(F.col("id").alias(fixed_key), F.col("features").alias("other"))
    rated = ratings.join(f, fixed_key)
    eq = normal_equations(rated, solve_for, rank, reg)
    return eq.select(F.col(solve_for).alias("id"), "n", solve_systems("gram", "rhs").alias("features"))


def fold_in(ratings: DataFrame, model, side: str, reg: float) -> DataFrame:
    """Factors for rated ids of ``side`` ('user' or 'item') that the model lacks.

    Only ratings whose counterpart has a vector are used.  Returns
    ``(<side>_id, n_ratings, features)``.
    """
    solve_for, fixed_key, other = (
        ("user_id", "item_id", model.items) if side == "user" else ("item_id", "user_id", model.users)
    )
    known = model.side(side).select(F.col("id").alias(solve_for))
    missing = ratings.join(known, solve_for, "left_anti")
    solved = solve_side(missing, other, solve_for, fixed_key, model.rank, reg)
    return solved.select(F.col("id").cast("bigint").alias(solve_for), F.col("n").alias("n_ratings"), "features")


def alternating_sweeps(ratings: DataFrame, items: DataFrame, rank: int, reg: float, sweeps: int) -> tuple[DataFrame, DataFrame]:
    """Warm-start ALS: from fixed item factors, solve users then items, ``sweeps`` times.

    The item factors of every sweep are written below the shared checkpoint
    folder, so the plan stays one sweep long however many sweeps run and a
    lost executor only recomputes the current sweep.  A sweep's user factors
    feed only its own item solve; the last sweep's are written as well.
    """
    users = None
    for _ in range(sweeps):
        users = solve_side(ratings, items, "user_id", "item_id", rank, reg).select("id", "features")
        items = materialize(solve_side(ratings, users, "item_id", "user_id", rank, reg).select("id", "features"))
    return (materialize(users) if users is not None else None), items


def user_gradients(ratings: DataFrame, model, reg: float) -> DataFrame:
    """Per user: ``n_ratings`` and the largest absolute component of the objective's gradient.

    For user u and component j the gradient (divided by 2 n_u) is the mean
    over u's ratings of ``(x_u . y_i - r) * y_ij`` plus ``reg * x_uj``; it is
    zero when x_u solves its normal equations.  Ratings whose user or item
    has no vector are left out.
    """
    r = model.rank
    u = model.users.select(F.col("id").cast("bigint").alias("user_id"), F.col("features").alias("x"))
    i = model.items.select(F.col("id").cast("bigint").alias("item_id"), F.col("features").alias("other"))
    # The vector meets its user's sums, not each rating, so a user with very many ratings is no hot key.
    sums = normal_equations(ratings.join(i, "item_id"), "user_id", r, reg).join(u, "user_id")
    if r > AGGREGATED_RANK:
        return sums.select("user_id", F.col("n").alias("n_ratings"), largest_gradient("gram", "rhs", "n", "x").alias("max_abs_grad"))
    left = [sum(F.col("gram")[j * r + l] * F.col("x")[l] for l in range(r)) for j in range(r)]
    grads = [F.abs((left[j] - F.col("rhs")[j]) / F.col("n")) for j in range(r)]
    return sums.select("user_id", F.col("n").alias("n_ratings"), (F.greatest(*grads) if r > 1 else grads[0]).alias("max_abs_grad"))
