"""Serving jobs on the stored factor models.

``als_r5_v1`` is the serving job's rank-5 model and ``als_r10_v2`` the
demos' rank-10 model.  Scores are double dot products, highest first, ties
to the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latentrec.operators import catalogue as cat
from latentrec.operators import reports, scoring, serving, topk
from latentrec.operators.factors import FactorModel, from_vectors
from latentrec.operators.feed import first_deliveries
from latentrec.operators.longest_first import top_k_longest_first
from latentrec.plans.catalogue import valid_items
from latentrec.plans.exports import item_lines, strict_ratings
from latentrec.session import read_table, work_dir
from latentrec.sources.model_store import load_model, save_model

JOB_MODEL, JOB_RANK = "als_r5_v1", 5
DEMO_MODEL, DEMO_RANK = "als_r10_v2", 10
JOB_K, DEMO_K = 10, 5
# The ids the serving job and the demos ask about.
SAMPLE_USER, SAMPLE_ITEM, SAMPLE_PAIR_ITEM = 100, 200, 1311


def stored_model(spark: SparkSession, data_dir: str, model: str = JOB_MODEL, rank: int | None = JOB_RANK) -> FactorModel:
    """One model out of the ``user_vectors`` / ``item_vectors`` tables."""
    return from_vectors(read_table(spark, data_dir, "user_vectors"), read_table(spark, data_dir, "item_vectors"), model, rank)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_pairs")


def top_items_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 films for every user asked in ``score_pairs`` that the model knows."""
    return topk.top_items_for_users(stored_model(spark, data_dir), _pairs(spark, data_dir), JOB_K, on_unknown="drop")


def top_users_for_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 users for every film asked in ``score_pairs`` that the model knows."""
    return topk.top_users_for_items(stored_model(spark, data_dir), _pairs(spark, data_dir), JOB_K, on_unknown="drop")


def top_items_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 films for every user of the model, written as a table and read back."""
    out = f"{work_dir(spark, 'top-items')}/recommendations"
    topk.top_items_all_users(stored_model(spark, data_dir), JOB_K).write.parquet(out)
    return spark.read.parquet(out)


def seen_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, film) pair that a valid export line or a feed event names, whatever became of the rating."""
    exported = strict_ratings(spark, data_dir).select(F.col("user_id").cast("long"), F.col("item_id").cast("long"))
    fed = first_deliveries(read_table(spark, data_dir, "rating_feed")).select("user_id", "item_id")
    return exported.union(fed.where("user_id is not null and item_id is not null")).distinct()


def recommend_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known user's ten best films that the user has not rated yet, titled, written as a table and read back."""
    out = work_dir(spark, "unseen-items")
    m = stored_model(spark, data_dir)
    topk.top_k(m.users, m.items, JOB_K, seen=seen_films(spark, data_dir)).write.parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    titled = cat.attach_titles(ranked, cat.titles_for(ranked, valid_items(spark, data_dir)))
    titled.select(F.col("user_id").cast("long"), "rank", F.col("item_id").cast("long"), "title", "score").write.parquet(f"{out}/lists")
    return spark.read.parquet(f"{out}/lists")


def top_users_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 users for every film of the model, written as a table and read back."""
    out = f"{work_dir(spark, 'top-users')}/audiences"
    topk.top_users_all_items(stored_model(spark, data_dir), JOB_K).write.parquet(out)
    return spark.read.parquet(out)


def top_items_bulk_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 films for every user by ``ALSModel``'s blocked single-precision recommender.

    The stored vectors are saved as an ``ALSModel`` (multiples of 1/64 are
    exact in float32) and ranked by ``recommendForAllUsers``; scores are
    single-precision, so near-ties may come in its own order.
    """
    path = f"{work_dir(spark, 'bulk-model')}/model"
    save_model(stored_model(spark, data_dir), path, layout="ml")
    als = load_model(spark, path, with_als=True).als
    recs = als.recommendForAllUsers(JOB_K)
    return recs.select("user_id", F.posexplode("recommendations").alias("pos", "r")).select(
        F.col("user_id").cast("int"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.item_id").cast("int").alias("item_id"),
        F.col("r.rating").cast("double").alias("score"),
    )


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pair of ``score_pairs`` with the demo model; an unknown id fails the job."""
    m = stored_model(spark, data_dir, DEMO_MODEL, DEMO_RANK)
    return scoring.predict(m, _pairs(spark, data_dir), on_unknown="error", keep=["pair_id"])


def predict_rating_drop_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pairs of ``score_pairs`` the demo model knows; drop the rest."""
    m = stored_model(spark, data_dir, DEMO_MODEL, DEMO_RANK)
    return scoring.predict(m, _pairs(spark, data_dir), on_unknown="drop", keep=["pair_id"])


def _films_for(model: FactorModel, user_id: int, k: int, on_unknown: str = "error") -> DataFrame:
    return topk.top_k_for_one(model.users, user_id, model.items, k, "user_id", "item_id", on_unknown)


def _users_for(model: FactorModel, item_id: int, k: int, on_unknown: str = "error") -> DataFrame:
    return topk.top_k_for_one(model.items, item_id, model.users, k, "item_id", "user_id", on_unknown)


def _question(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("question"), "rank", "user_id", "item_id", "score")


def demo_query_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demos' questions on the rank-10 model: top 5 for user 100, (100, 1311), top 5 for film 200.

    A question whose id has no vector yields no rows.
    """
    m = stored_model(spark, data_dir, DEMO_MODEL, DEMO_RANK)
    items = _films_for(m, SAMPLE_USER, DEMO_K, on_unknown="drop")
    users = _users_for(m, SAMPLE_ITEM, DEMO_K, on_unknown="drop")
    pair = spark.createDataFrame([(SAMPLE_USER, SAMPLE_PAIR_ITEM)], "user_id int, item_id int")
    score = scoring.predict(m, pair, on_unknown="drop").withColumn("rank", F.lit(1))
    return _question(items, "items_for_user").unionByName(_question(score, "score")).unionByName(
        _question(users, "users_for_item")
    )


def job_query_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving job's questions on the rank-5 model: top 10 for user 100 and for film 200."""
    m = stored_model(spark, data_dir)
    items = _films_for(m, SAMPLE_USER, JOB_K)
    users = _users_for(m, SAMPLE_ITEM, JOB_K)
    return _question(items, "items_for_user").unionByName(_question(users, "users_for_item"))


def _report_job(spark, data_dir, model: FactorModel, mode: str, target: int, k: int, name: str) -> DataFrame:
    if mode == serving.USER_MODE:
        ranked = _films_for(model, target, k)
        heading = f"recommendations for user {target}"
    else:
        ranked = _users_for(model, target, k)
        heading = f"recommended users for film {target}"
    out = work_dir(spark, name)
    lines = item_lines(spark, data_dir)
    cat.rejected_item_lines(lines).write.parquet(f"{out}/rejected_catalogue")
    ranked.write.parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    titles = cat.titles_for(ranked, cat.parse_items(lines, on_error="skip"))
    rows = reports.user_report(ranked, titles) if mode == serving.USER_MODE else reports.item_report(ranked, titles)
    rows.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    reports.write_report_text(stored, heading, f"{out}/report")
    return stored


def recommend_for_user_job(spark: SparkSession, data_dir: str, user_id: int = SAMPLE_USER) -> DataFrame:
    """The serving job for one user: top 10 titled films, report lines and a text report."""
    return _report_job(spark, data_dir, stored_model(spark, data_dir), serving.USER_MODE, user_id, JOB_K, "user-report")


def recommend_for_item_job(spark: SparkSession, data_dir: str, item_id: int = SAMPLE_ITEM) -> DataFrame:
    """The serving job for one film: top 10 users with the film's title and a text report."""
    return _report_job(spark, data_dir, stored_model(spark, data_dir), serving.ITEM_MODE, item_id, JOB_K, "item-report")


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user report rows for every known user asked in ``score_pairs``."""
    m = stored_model(spark, data_dir)
    ranked = topk.top_items_for_users(m, _pairs(spark, data_dir), JOB_K, on_unknown="drop")
    return reports.user_report(ranked, cat.concatenated_titles(valid_items(spark, data_dir)))


def item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-film report rows for every known film asked in ``score_pairs``."""
    m = stored_model(spark, data_dir)
    ranked = topk.top_users_for_items(m, _pairs(spark, data_dir), JOB_K, on_unknown="drop")
    return reports.item_report(ranked, cat.concatenated_titles(valid_items(spark, data_dir)))


def serve_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every servable request of ``rec_requests``; report the others.

    Unanswerable requests, with their reason, are written as one table and
    the titled answers as another, which is read back.
    """
    out = work_dir(spark, "requests")
    m = stored_model(spark, data_dir)
    requests = read_table(spark, data_dir, "rec_requests")
    serving.unknown_requests(requests, m).write.parquet(f"{out}/unanswered")
    serving.route(requests, m).write.parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    # Titles are grouped only for the films the answers name.
    titles = cat.titles_for(ranked, valid_items(spark, data_dir))
    cat.attach_titles(ranked, titles).select(
        "request_id", "mode", "rank", "user_id", "item_id", "title", "score"
    ).write.parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")


def unknown_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of ``rec_requests`` that cannot be served, with the reason."""
    return serving.unknown_requests(read_table(spark, data_dir, "rec_requests"), stored_model(spark, data_dir))


def approx_top_items_mips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top 10 films for every user, scoring only the best-bounded clusters of films."""
    from latentrec.operators.mips import approx_top_k

    m = stored_model(spark, data_dir)
    return approx_top_k(m.users, m.items, m.rank, JOB_K)


def top_items_all_users_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top 10 for every user over a catalogue of millions of films, skipping films that cannot enter a list.

    A user or film whose vector is not exactly five finite numbers takes no part.
    """
    bad = F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce((F.size("features") == 5) & ~bad, F.lit(False))
    users = read_table(spark, data_dir, "user_vectors").where("model = 'als_r5_v1'")
    films = read_table(spark, data_dir, "large_item_vectors")
    users = users.select(F.col("user_id").alias("id"), "features").where(usable)
    ranked = top_k_longest_first(users, films.select(F.col("item_id").alias("id"), "features").where(usable), 10)
    return ranked.select(F.col("user_id").cast("long"), "rank", F.col("item_id").cast("long"), "score")


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every film of the rank-5 model, the ten others whose vectors point most nearly the same way.

    A film whose vector is not five finite numbers, or is all zeros, has no direction and takes no part.
    """
    items = read_table(spark, data_dir, "item_vectors").where(F.col("model") == JOB_MODEL).select(F.col("item_id").alias("id"), "features")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    sized = items.where(F.size("features") == JOB_RANK).withColumn("length", length).where("length > 0 and length < double('infinity')")
    units = sized.select("id", F.transform("features", lambda x: x / F.col("length")).alias("features"))
    # One more than asked, since a film is among its own nearest.
    near = topk.top_k(units, units, JOB_K + 1, "item_id", "similar_item_id").where("item_id != similar_item_id")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("rank"))
    ranked = near.withColumn("rank", place).where(F.col("rank") <= JOB_K)
    return ranked.select(
        F.col("item_id").cast("long"), "rank", F.col("similar_item_id").cast("long"), F.col("score").alias("similarity")
    )
