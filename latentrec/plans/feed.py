"""Jobs over the live rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.text import rating_line
from latentrec.operators import catalogue as cat
from latentrec.operators import feed as feed_ops
from latentrec.operators.overlap import most_overlapping
from latentrec.plans.catalogue import valid_items
from latentrec.plans.models import feed_events
from latentrec.plans.serving import stored_model
from latentrec.session import materialize, read_table, table_path, work_dir
from latentrec.streaming import feed as feed_stream
from latentrec.streaming import requests as request_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the event table (each event once), then read it."""
    out = work_dir(spark, "feed-ingest")
    source = table_path(data_dir, "rating_feed")
    _run(feed_stream.ingest_events(spark, source, f"{out}/events", f"{out}/checkpoint"))
    return feed_stream.read_events(spark, f"{out}/events")


def feed_upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the current-ratings table by merge, then read its latest version."""
    out = work_dir(spark, "feed-upsert")
    source = table_path(data_dir, "rating_feed")
    _run(feed_stream.upsert_ratings(spark, source, f"{out}/ratings", f"{out}/checkpoint"))
    return feed_stream.read_ratings(spark, f"{out}/ratings")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events unusable for training, with the reason; clean events go to their own table."""
    out = work_dir(spark, "feed-quarantine")
    events = feed_events(spark, data_dir)
    feed_ops.clean_events(events).write.parquet(f"{out}/clean")
    feed_ops.quarantined(events).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def feed_item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (UTC hour of rating time, film): on-time in-range ratings and their mean, by streaming.

    The stream emits each hour once it is final; the result adds the hours
    still open when the input ends.
    """
    out = work_dir(spark, "feed-windows")
    source = table_path(data_dir, "rating_feed")
    partitions = read_table(spark, data_dir, "rating_feed").agg(F.count_distinct("feed_partition")).first()[0]
    _run(feed_stream.item_window_counts(spark, source, f"{out}/counts", f"{out}/checkpoint", partitions))
    return feed_stream.read_window_counts(spark, f"{out}/counts")


def feed_user_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: events, rated events, first and last rating time."""
    return feed_ops.user_activity(feed_events(spark, data_dir))


def feed_trending_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated films per UTC day of rating time."""
    return feed_ops.trending_daily(feed_events(spark, data_dir))


def feed_late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: deliveries, positions, first deliveries and late ones."""
    return feed_ops.late_rows_by_day(read_table(spark, data_dir, "rating_feed"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct users in the deduplicated feed."""
    return feed_events(spark, data_dir).where(F.col("user_id").isNotNull()).agg(
        feed_ops.sketch_distinct(F.col("user_id")).alias("n_users_approx")
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct users per UTC day of rating time."""
    return feed_events(spark, data_dir).where(F.col("user_id").isNotNull()).groupBy(
        feed_ops.utc_day(F.col("event_time")).alias("day")
    ).agg(feed_ops.sketch_distinct(F.col("user_id")).alias("n_users_approx"))


def also_liked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every film, the ten films whose likers overlap most with its own; a film is liked at four stars or more."""
    current = feed_ops.current_ratings(feed_events(spark, data_dir))
    return most_overlapping(current.where(F.col("rating").between(4, 5)).select("item_id", "user_id"), 10)


def write_rating_lines(ratings: DataFrame, path: str) -> None:
    """Write current ratings that a model can learn from as tab-separated export lines, in text files below ``path``."""
    rows = ratings.where(
        feed_ops.in_star_range(F.col("rating")) & feed_ops.fits_int32(F.col("user_id")) & feed_ops.fits_int32(F.col("item_id"))
    )
    epoch = F.floor(F.unix_micros("event_time") / F.lit(1_000_000))
    rows.select(rating_line(F.col("user_id"), F.col("item_id"), F.col("rating"), epoch).alias("value")).write.text(path)


def export_feed_as_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current feed ratings as tab-separated export lines; read them back as typed lines."""
    out = f"{work_dir(spark, 'feed-export')}/lines"
    write_rating_lines(feed_ops.current_ratings(feed_events(spark, data_dir)), out)
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(out).select(
        F.get(parts, 0).cast("bigint").alias("user_id"), F.get(parts, 1).cast("bigint").alias("item_id"),
        F.col("value").alias("line"),
    )


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer ``rec_requests`` as a stream with the batch router's answers, each request once."""
    out = work_dir(spark, "request-stream")
    model = stored_model(spark, data_dir)
    # Titles are grouped once, not once per micro-batch.
    titles = materialize(cat.concatenated_titles(valid_items(spark, data_dir)))
    source = table_path(data_dir, "rec_requests")
    _run(request_stream.serve_stream(spark, source, model, titles, f"{out}/answers", f"{out}/rejected", f"{out}/checkpoint"))
    return request_stream.read_answers(spark, f"{out}/answers")
