"""Jobs that check, refresh and extend stored factor models against the feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.vectors import dot_upto, has_non_finite
from latentrec.operators import scoring, solve, topk
from latentrec.operators.factors import FactorModel, from_vectors
from latentrec.operators.feed import current_ratings, first_deliveries, in_star_range, utc_day
from latentrec.plans.serving import DEMO_MODEL, DEMO_RANK, JOB_K, stored_model
from latentrec.session import materialize, read_table, work_dir
from latentrec.sources.model_store import load_model, save_model

JOB_REG = 0.1
SWEEPS = 3


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with each event once, from its first delivery."""
    return first_deliveries(read_table(spark, data_dir, "rating_feed"))


def feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current feed ratings (latest per pair, withdrawals removed) within 0.5..5 stars."""
    return current_ratings(feed_events(spark, data_dir)).where(in_star_range(F.col("rating")))


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rank-5 stored model as one model directory and read it back."""
    path = save_model(stored_model(spark, data_dir), f"{work_dir(spark, 'saved-model')}/model")
    return load_model(spark, path).rows()


def model_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rank-5 model, put the rank-10 model in its place, and read back what is served then."""
    path = save_model(stored_model(spark, data_dir), f"{work_dir(spark, 'served-model')}/model")
    newer = stored_model(spark, data_dir, DEMO_MODEL, DEMO_RANK)
    try:
        save_model(newer, path)
    except FileExistsError:  # a served model is only replaced by those who ask for it
        save_model(newer, path, overwrite=True)
    else:
        raise RuntimeError(f"{path} was overwritten without asking for it")
    return load_model(spark, path).rows()


def validate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, side): vectors, distinct ids, shortest/longest vector, non-finite vectors."""
    def side(table: str, id_col: str, name: str) -> DataFrame:
        return read_table(spark, data_dir, table).groupBy("model").agg(
            F.count(F.lit(1)).alias("n_vectors"),
            F.count_distinct(id_col).alias("n_ids"),
            F.min(F.size("features")).cast("int").alias("min_len"),
            F.max(F.size("features")).cast("int").alias("max_len"),
            F.count_if(has_non_finite(F.col("features"))).alias("n_nonfinite"),
        ).select("model", F.lit(name).alias("side"), "n_vectors", "n_ids", "min_len", "max_len", "n_nonfinite")

    return side("user_vectors", "user_id", "user").unionByName(side("item_vectors", "item_id", "item"))


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, side): ids active in the feed and how many the model has a vector for."""
    events = feed_events(spark, data_dir)
    parts = []
    for side, table, id_col in (("user", "user_vectors", "user_id"), ("item", "item_vectors", "item_id")):
        active = events.where(F.col(id_col).isNotNull()).select(id_col).distinct()
        vectors = read_table(spark, data_dir, table)
        models = vectors.select("model").distinct()
        covered = vectors.select("model", id_col).join(active, id_col).groupBy("model").agg(F.count(F.lit(1)).alias("n_covered"))
        n_active = active.count()
        parts.append(
            models.join(covered, "model", "left")
            .select("model", F.lit(side).alias("side"), F.lit(n_active).cast("bigint").alias("n_active"),
                    F.coalesce("n_covered", F.lit(0)).cast("bigint").alias("n_covered"))
        )
    return parts[0].unionByName(parts[1])


def _models(spark: SparkSession, data_dir: str) -> list[tuple[str, int]]:
    """Stored model names with their ranks (a handful of rows)."""
    rows = read_table(spark, data_dir, "item_vectors").groupBy("model").agg(F.max(F.size("features")).alias("r")).collect()
    return sorted((r["model"], int(r["r"])) for r in rows)


def _scored_by_model(spark: SparkSession, data_dir: str, events: DataFrame) -> DataFrame:
    """Events joined to the vectors of every stored model that knows both ids, with the squared error.

    One pass over the events for all models: each event meets the user's
    vectors (one per model), then the item's vector of the same model.
    """
    max_rank = max(r for _, r in _models(spark, data_dir))
    uv = read_table(spark, data_dir, "user_vectors").select("model", "user_id", F.col("features").alias("uf"))
    iv = read_table(spark, data_dir, "item_vectors").select("model", "item_id", F.col("features").alias("vf"))
    err = F.col("rating") - dot_upto(F.col("uf"), F.col("vf"), max_rank)
    return events.join(uv, "user_id").join(iv, ["model", "item_id"]).withColumn("sq", err * err)


def _rated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_events(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & in_star_range(F.col("rating"))
    ).select("user_id", "item_id", "rating", "event_time")


def stored_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model's RMSE on deduplicated in-range feed ratings, with scored/skipped counts."""
    events = _rated_events(spark, data_dir)
    n_events = events.count()
    per_model = _scored_by_model(spark, data_dir, events).groupBy("model").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg("sq")).alias("rmse")
    )
    models = read_table(spark, data_dir, "user_vectors").select("model").distinct()
    return models.join(per_model, "model", "left").select(
        "model",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        (F.lit(n_events) - F.coalesce("n_scored", F.lit(0))).cast("bigint").alias("n_skipped"),
        "rmse",
    )


def feed_prediction_error_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (UTC day of rating, model): events both of whose ids the model knows, and their RMSE."""
    scored = _scored_by_model(spark, data_dir, _rated_events(spark, data_dir))
    return scored.groupBy(utc_day(F.col("event_time")).alias("day"), "model").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg("sq")).alias("rmse")
    )


def _known_pair_ratings(spark: SparkSession, data_dir: str, model: FactorModel, need: str) -> DataFrame:
    r = feed_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    if need in ("item", "both"):
        r = r.join(model.items.select(F.col("id").cast("bigint").alias("item_id")), "item_id", "left_semi")
    if need in ("user", "both"):
        r = r.join(model.users.select(F.col("id").cast("bigint").alias("user_id")), "user_id", "left_semi")
    return r


def user_gradient_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user of the rank-5 model: largest gradient component of its objective on feed ratings."""
    m = stored_model(spark, data_dir)
    return solve.user_gradients(feed_ratings(spark, data_dir), m, JOB_REG)


def _long_ids(m: FactorModel) -> FactorModel:
    def widen(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("bigint").alias("id"), "features")

    return FactorModel(widen(m.users), widen(m.items), m.rank)


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors for feed users the rank-5 model lacks, solved against its film factors."""
    m = _long_ids(stored_model(spark, data_dir))
    return solve.fold_in(_known_pair_ratings(spark, data_dir, m, "item"), m, "user", JOB_REG)


def fold_in_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors for rated films the rank-5 model lacks, solved against its user factors."""
    m = _long_ids(stored_model(spark, data_dir))
    return solve.fold_in(_known_pair_ratings(spark, data_dir, m, "user"), m, "item", JOB_REG)


def als_fixed_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three ALS sweeps over feed ratings from the stored rank-5 film factors."""
    m = _long_ids(stored_model(spark, data_dir))
    ratings = materialize(_known_pair_ratings(spark, data_dir, m, "item"))
    users, items = solve.alternating_sweeps(ratings, m.items, m.rank, JOB_REG, SWEEPS)
    return users.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"), "features").unionByName(
        items.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    )


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold start: fold-in factors for feed users without a vector, then their top 10 films."""
    m = stored_model(spark, data_dir)
    folded = materialize(fold_in_users(spark, data_dir).select(F.col("user_id").alias("id"), "features"))
    ranked = topk.top_k(folded, m.items, 10, "user_id", "item_id")
    return ranked.select(F.col("user_id").cast("bigint"), "rank", "item_id", "score")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model: how many of the films that users like (4 stars or more) their top 10 holds, and how high.

    Averages are over the users with a vector in the model and at least one liked film.
    """
    liked = materialize(feed_ratings(spark, data_dir).where("rating >= 4").select("user_id", "item_id"))
    totals = liked.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    rows = []
    for name, rank in _models(spark, data_dir):
        model = _long_ids(stored_model(spark, data_dir, name, rank))
        users = model.users.join(totals.select(F.col("user_id").alias("id")), "id", "left_semi")
        found = topk.top_k(users, model.items, JOB_K).join(liked, ["user_id", "item_id"])
        hits = found.groupBy("user_id").agg(F.count("*").alias("hits"), F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"))
        best = F.aggregate(F.sequence(F.lit(1), F.least("n_liked", F.lit(JOB_K)).cast("int")), F.lit(0.0), lambda total, i: total + 1 / F.log2(i + 1))
        judged = users.select(F.col("id").alias("user_id")).join(totals, "user_id").join(hits, "user_id", "left").fillna(0, ["hits", "gain"])
        rows.append(judged.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("n_users"),
            F.coalesce(F.sum("hits"), F.lit(0)).alias("n_hits"),
            F.avg(F.col("hits") / JOB_K).alias("precision_at_10"),
            F.avg(F.col("hits") / F.col("n_liked")).alias("recall_at_10"),
            F.avg(F.col("gain") / best).alias("ndcg_at_10"),
        ))
    return reduce(DataFrame.unionByName, rows)
