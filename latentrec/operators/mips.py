"""Top-k by maximum inner product over clustered items: approximate, or exact with pruning.

Item vectors are grouped by KMeans into ``n_clusters`` clusters.  For a user
``x`` and a cluster with centre ``c`` and radius ``r`` (the largest distance
of a member from ``c``), every member ``y`` satisfies

    x . y = x . c + x . (y - c) <= x . c + |x| r        (Cauchy-Schwarz)

Each user ranks the clusters by that bound and scores only the members of
its ``n_probe`` best clusters, exactly, in numpy tiles; everything else is
skipped.  Recall falls when the true best items sit in clusters with a weak
bound; raising ``n_probe`` trades speed back for recall.

``exact_top_k_pruned`` adds a second round that scores every remaining
cluster whose bound reaches the user's k-th score, which makes the result
exact while still skipping the clusters that cannot contribute.

The cluster table has ``n_clusters`` rows whatever the data size, so it is
read once on the driver and shipped to the tasks with the bound function,
which ranks a batch of users against all centres with one numpy product.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from latentrec.functions.vectors import norm
from latentrec.operators.topk import _PARTIAL_SCHEMA, DEFAULT_TILE, rank_tile
from latentrec.session import materialize

# The cluster table travels with every task; keep it small.
MAX_CLUSTERS = 4096


def cluster_items(items: DataFrame, rank: int, n_clusters: int, seed: int = 42) -> tuple[DataFrame, list[tuple[int, list[float], float]]]:
    """Assign items to clusters; returns ``(id, features, cluster)`` and ``(cluster, centre, radius)`` rows."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = items.withColumn("v", array_to_vector("features"))
    km = KMeans(k=n_clusters, seed=seed, featuresCol="v", predictionCol="cluster", maxIter=10).fit(vec)
    centres = [list(map(float, c)) for c in km.clusterCenters()]
    assigned = km.transform(vec).select("id", "features", F.col("cluster").cast("int"))
    spark = items.sparkSession
    centre_rows = spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>")
    diff = F.zip_with("features", "centre", lambda a, b: a - b)
    radii = {
        r["cluster"]: float(r["radius"])
        for r in assigned.join(centre_rows, "cluster").groupBy("cluster").agg(F.max(norm(diff, rank)).alias("radius")).collect()
    }
    clusters = [(c, centres[c], radii[c]) for c in sorted(radii)]
    return assigned, clusters


def _probe_udf(clusters: list[tuple[int, list[float], float]], n_probe: int):
    """A pandas UDF giving each user's ``n_probe`` clusters with the best bounds, best first."""
    ids = np.array([c for c, _, _ in clusters], dtype=np.int32)
    centres = np.array([centre for _, centre, _ in clusters], dtype=np.float64)
    radii = np.array([radius for _, _, radius in clusters], dtype=np.float64)

    @F.pandas_udf(ArrayType(IntegerType()))
    def probe(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(features.to_numpy()).astype(np.float64)
        bound = x @ centres.T + np.linalg.norm(x, axis=1)[:, None] * radii[None, :]
        best = np.argsort(-bound, axis=1, kind="stable")[:, :n_probe]
        return pd.Series(list(ids[best]))

    return probe


def approx_top_k(
    users: DataFrame,
    items: DataFrame,
    rank: int,
    k: int = 10,
    n_clusters: int | None = None,
    n_probe: int | None = None,
    tile: int = DEFAULT_TILE,
    seed: int = 42,
) -> DataFrame:
    """Approximate top ``k`` items per user: ``(user_id, rank, item_id, score)``, exact scores."""
    n_items = items.count()
    n_clusters = n_clusters or max(1, min(n_items, MAX_CLUSTERS, round(math.sqrt(n_items))))
    n_probe = min(n_clusters, n_probe or max(1, math.ceil(n_clusters / 4)))
    assigned, clusters = cluster_items(items, rank, n_clusters, seed)

    probe = _probe_udf(clusters, n_probe)
    probes = users.select(
        F.col("id").cast("long").alias("qid"), "features",
        F.explode(probe(F.col("features"))).alias("cluster"),
    )
    partial = _score_clusters(probes, assigned, k, n_clusters, tile)
    return _merge(partial, k, users, items)


def _score_clusters(probes: DataFrame, assigned: DataFrame, k: int, n_clusters: int, tile: int) -> DataFrame:
    """Per (user, probed cluster): the user's k best members of that cluster, in numpy tiles.

    ``probes`` holds ``qid, features, cluster`` rows; users probing one
    cluster are cut into blocks so a popular cluster still makes bounded tiles.
    """
    n_probes = probes.count()
    n_ub = max(1, math.ceil(n_probes / max(1, n_clusters) / tile))
    # As the other side's, the block number is an int: a long of equal value would go to another partition.
    q = probes.withColumn("ub", F.pmod(F.xxhash64("qid"), F.lit(n_ub)).cast("int"))
    c = assigned.select(
        F.col("id").cast("long").alias("cid"), "features", "cluster",
        F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))).alias("ub"),
    )

    def per_tile(qp: pd.DataFrame, cp: pd.DataFrame) -> pd.DataFrame:
        return rank_tile(qp[["qid", "features"]], cp[["cid", "features"]], k)

    return q.groupBy("cluster", "ub").cogroup(c.groupBy("cluster", "ub")).applyInPandas(per_tile, schema=_PARTIAL_SCHEMA)


def _merge(partial: DataFrame, k: int, users: DataFrame, items: DataFrame) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("cid").asc())
    return partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("qid").cast(users.schema["id"].dataType).alias("user_id"), F.col("rank").cast("int"),
        F.col("cid").cast(items.schema["id"].dataType).alias("item_id"), "score",
    )


def _remaining_udf(clusters: list[tuple[int, list[float], float]], n_probe: int):
    """Clusters past a user's first ``n_probe`` whose bound reaches the user's threshold."""
    ids = np.array([c for c, _, _ in clusters], dtype=np.int32)
    centres = np.array([centre for _, centre, _ in clusters], dtype=np.float64)
    radii = np.array([radius for _, _, radius in clusters], dtype=np.float64)

    @F.pandas_udf(ArrayType(IntegerType()))
    def remaining(features: pd.Series, threshold: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(features.to_numpy()).astype(np.float64)
        bound = x @ centres.T + np.linalg.norm(x, axis=1)[:, None] * radii[None, :]
        order = np.argsort(-bound, axis=1, kind="stable")
        t = threshold.to_numpy(dtype=np.float64)
        # Room for rounding, so that a tie with the k-th score is never lost.
        t = t - 1e-9 * np.maximum(1, np.abs(np.nan_to_num(t, neginf=0)))
        out = []
        for row in range(len(x)):
            rest = order[row, n_probe:]
            out.append(ids[rest[bound[row, rest] >= t[row]]])
        return pd.Series(out)

    return remaining


def exact_top_k_pruned(
    users: DataFrame,
    items: DataFrame,
    rank: int,
    k: int = 10,
    n_clusters: int | None = None,
    n_probe: int | None = None,
    tile: int = DEFAULT_TILE,
    seed: int = 42,
) -> DataFrame:
    """Exact top ``k`` items per user, skipping clusters that cannot reach the list.

    Round one scores each user's ``n_probe`` best-bounded clusters and takes
    the user's k-th best score ``t`` (minus infinity with fewer than k).
    Round two scores only the remaining clusters whose bound is at least
    ``t``; any item never scored has ``score <= bound < t``, so it cannot
    displace a listed item and the result equals the full search.  Same
    columns and tie order as ``top_k``.
    """
    n_items = items.count()
    n_clusters = n_clusters or max(1, min(n_items, MAX_CLUSTERS, round(math.sqrt(n_items))))
    n_probe = min(n_clusters, n_probe or max(1, math.ceil(n_clusters / 4)))
    assigned, clusters = cluster_items(items, rank, n_clusters, seed)
    assigned = materialize(assigned)
    base = users.select(F.col("id").cast("long").alias("qid"), "features")
    first = base.select("qid", "features", F.explode(_probe_udf(clusters, n_probe)(F.col("features"))).alias("cluster"))
    partial1 = materialize(_score_clusters(first, assigned, k, n_clusters, tile))
    kth = _merge(partial1, k, users, items).groupBy(F.col("user_id").cast("long").alias("qid")).agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("kth")
    )
    threshold = F.when(F.col("n") >= k, F.col("kth")).otherwise(F.lit(float("-inf")))
    second = base.join(kth, "qid", "left").select(
        "qid", "features",
        F.explode(_remaining_udf(clusters, n_probe)(F.col("features"), F.coalesce(threshold, F.lit(float("-inf"))))).alias("cluster"),
    )
    partial2 = _score_clusters(second, assigned, k, n_clusters, tile)
    return _merge(partial1.unionByName(partial2), k, users, items)
