"""The live rating feed: delivery dedup, current ratings, checks and daily views.

The feed is a partitioned log of rating events; the same event may be
delivered more than once (a re-delivery at a new offset, or an exact replay
of a row).  ``first_deliveries`` keeps each event once, from its earliest
delivery, and every other view starts from it.

Days are UTC calendar days computed from epoch microseconds, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "user_id", "item_id", "rating", "event_time", "ingest_time", "channel"]
FEED_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, event_time timestamp, "
    "ingest_time timestamp, channel string, feed_partition int, feed_offset bigint"
)
# The ratings a user can give: half stars from 0.5 to 5.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def first_deliveries(feed: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per ``event_id`` from its first delivery.

    First means the smallest ``(ingest_time, feed_partition, feed_offset)``.
    ``min`` over a struct is an ordinary aggregate, combined map-side, so a
    much re-delivered event costs no more shuffle than others.  With
    ``keep_position`` the chosen row's ``feed_partition`` and ``feed_offset``
    are kept too.
    """
    first = F.min(F.struct(
        "ingest_time", "feed_partition", "feed_offset", "user_id", "item_id", "rating", "event_time", "channel"
    )).alias("f")
    position = [F.col("f.feed_partition").alias("feed_partition"), F.col("f.feed_offset").alias("feed_offset")]
    return feed.groupBy("event_id").agg(first).select(
        "event_id", *[F.col(f"f.{c}").alias(c) for c in EVENT_COLUMNS[1:]], *(position if keep_position else [])
    )


def current_ratings(events: DataFrame) -> DataFrame:
    """The current rating of every (user, item) pair: the latest event wins.

    Latest is the largest ``(event_time, event_id)``, whatever the arrival
    order.  A winning event with a null rating is a withdrawal: the pair has
    no row.  Out-of-range ratings are kept as given.
    """
    latest = F.max(F.struct("event_time", "event_id", "rating")).alias("w")
    return (
        events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(latest)
        .where(F.col("w.rating").isNotNull())
        .select("user_id", "item_id", F.col("w.rating").alias("rating"),
                F.col("w.event_time").alias("event_time"), F.col("w.event_id").alias("event_id"))
    )


def in_star_range(rating: Column) -> Column:
    """Rating between 0.5 and 5 inclusive."""
    return rating.between(0.5, 5.0)


def fits_int32(id_col: Column) -> Column:
    """The id lies in the signed 32-bit range."""
    return id_col.between(-(2**31), 2**31 - 1)


def trainable_ratings(current: DataFrame) -> DataFrame:
    """Current ratings usable for training: in [0.5, 5] with 32-bit ids, typed for ALS."""
    return current.where(
        in_star_range(F.col("rating")) & fits_int32(F.col("user_id")) & fits_int32(F.col("item_id"))
    ).select(F.col("user_id").cast("int"), F.col("item_id").cast("int"), "rating")


def quarantine_reason(user_id: Column, item_id: Column, rating: Column) -> Column:
    """First failing check of an event, or null: null_user, null_item, bad_rating."""
    return (
        F.when(user_id.isNull(), F.lit("null_user"))
        .when(item_id.isNull(), F.lit("null_item"))
        .when(rating.isNotNull() & ~rating.isin(*STAR_VALUES), F.lit("bad_rating"))
    )


def quarantined(events: DataFrame) -> DataFrame:
    """Events that cannot be used for training, with the first failing reason."""
    reason = quarantine_reason(F.col("user_id"), F.col("item_id"), F.col("rating"))
    return events.select("event_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_events(events: DataFrame) -> DataFrame:
    """Events passing every check, unchanged."""
    return events.where(quarantine_reason(F.col("user_id"), F.col("item_id"), F.col("rating")).isNull())


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: events, rated events, first and last event time."""
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count("rating").alias("n_rated"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def on_time(max_delay_hours: int) -> Column:
    """Ingested at most ``max_delay_hours`` after the event time (early stamps count)."""
    return F.col("ingest_time") <= F.col("event_time") + F.make_interval(hours=F.lit(max_delay_hours))


def trending_daily(events: DataFrame, top: int = 10, max_delay_hours: int = 24) -> DataFrame:
    """Per UTC day of rating: the ``top`` most-rated items, ties to the smaller id.

    Per-(day, item) counts are combined map-side; the per-day ranking is a
    window that keeps ``top`` rows per day before its shuffle.
    """
    counts = (
        events.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull() & on_time(max_delay_hours))
        .groupBy(utc_day(F.col("event_time")).alias("day"), "item_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    w = Window.partitionBy("day").orderBy(F.col("n_ratings").desc(), F.col("item_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "day", F.col("rank").cast("int"), "item_id", "n_ratings"
    )


def item_hourly(events: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Per (hour of rating time, item): count and mean of in-range ratings ingested on time."""
    return (
        events.where(F.col("item_id").isNotNull() & in_star_range(F.col("rating")) & on_time(max_delay_hours))
        .groupBy(utc_hour_start(F.col("event_time")).alias("window_start"), "item_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def late_rows_by_day(feed: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per UTC day of arrival: rows, distinct log positions, first deliveries, late first deliveries."""
    day = utc_day(F.col("ingest_time"))
    rows = feed.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("feed_partition", "feed_offset").alias("n_positions"),
    )
    late = F.col("ingest_time") > F.col("event_time") + F.make_interval(hours=F.lit(late_after_hours))
    firsts = first_deliveries(feed, keep_position=True).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_first"), F.count_if(late).alias("n_late")
    )
    return rows.join(firsts, "day", "left").select(
        "day", "n_rows", "n_positions",
        F.coalesce("n_first", F.lit(0)).cast("bigint").alias("n_first"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
    )


def sketch_distinct(col: Column, lg_k: int = 14) -> Column:
    """Approximate distinct count through a mergeable HLL sketch.

    Small counts are kept as exact coupon lists inside the sketch, so they
    come out exact; large ones carry about 0.8% relative standard error at
    ``lg_k = 14`` (16 KB per group), well inside a 5% bound.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def pair_key(user_id: Column, item_id: Column) -> Column:
    """Both 32-bit ids packed into one BIGINT, losslessly."""
    return F.shiftleft(user_id.cast("bigint"), 32) + (item_id.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))
