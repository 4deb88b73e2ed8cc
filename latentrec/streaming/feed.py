"""Streaming jobs over the rating feed.

Each job reads the feed as a file stream with a declared schema and keeps its
progress in a checkpoint folder.  Micro-batch ``n`` writes its own ``batch=n``
folders, each of which appears whole or not at all, so a batch that runs again
after a crash finds what it finished and repeats the rest.

Results do not depend on the order in which files or log partitions are read:
an event counts by the earliest of all its deliveries, also if that one is read last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latentrec.operators.feed import FEED_SCHEMA, current_ratings, first_deliveries, item_hourly, utc_hour_start
from latentrec.session import stream_source_path
from latentrec.sources.model_store import path_exists, write_once

_POSITION = ("ingest_time", "feed_partition", "feed_offset")
_PAIR = ["user_id", "item_id"]
_MICROS_PER_HOUR = 3_600_000_000


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of deliveries, with its declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source))


def _start(stream: DataFrame, step, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _stored(spark: SparkSession, table: str, upto: int | None = None, schema: str = FEED_SCHEMA) -> DataFrame:
    """Rows that the batches up to ``upto`` (default: all) wrote, with their ``batch``."""
    schema = f"{schema}, batch bigint"
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table)
    return rows if upto is None else rows.where(F.col("batch") <= upto)


def store_deliveries(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Store the deliveries of a batch that are the earliest of their event so far, and return them.

    Stored events are looked up by id over the whole table, which reads four
    narrow columns and shuffles only the events that the batch names.
    """
    spark = batch.sparkSession
    new = first_deliveries(batch, keep_position=True).persist()
    known = _stored(spark, table, batch_id - 1).join(new.select("event_id"), "event_id", "left_semi")
    known = known.select(F.col("event_id").alias("known"), F.struct(*_POSITION).alias("earlier"))
    repeated = (F.col("event_id") == F.col("known")) & (F.col("earlier") <= F.struct(*_POSITION))
    write_once(new.join(known, repeated, "left_anti"), f"{table}/batch={batch_id}")
    new.unpersist()
    return _stored(spark, table).where(F.col("batch") == batch_id)


def ingest_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream feed deliveries into an event table, from which ``read_events`` takes each event once.

    Re-deliveries of stored events are dropped on arrival.  Only a delivery
    earlier than the one stored is added; readers then prefer it.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        store_deliveries(batch, batch_id, table)

    return _start(read_feed_stream(spark, source, max_files_per_trigger), step, checkpoint, available_now)


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The event table: one row per event from its earliest stored delivery."""
    return first_deliveries(_stored(spark, table))


def upsert_ratings(spark: SparkSession, source: str, table: str, checkpoint: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream feed deliveries into a ratings table keyed by (user_id, item_id), by merge.

    Per key, the event with the largest ``(event_time, event_id)`` wins,
    counting each event by its first delivery only; a winning withdrawal
    (null rating) deletes the key.

    A batch finds the keys that its events name, or named before an earlier
    delivery corrected them, and writes their new rows to ``ratings/batch=n``;
    a null rating stands for a deleted key.  The latest batch's row of a key holds.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        new = store_deliveries(batch, batch_id, f"{table}/events")
        stored = _stored(batch.sparkSession, f"{table}/events", batch_id)
        keys = stored.join(new.select("event_id"), "event_id", "left_semi").select(*_PAIR).dropna().distinct()
        named = stored.join(keys, _PAIR, "left_semi").select("event_id").distinct()
        ratings = current_ratings(first_deliveries(stored.join(named, "event_id", "left_semi")))
        write_once(keys.join(ratings, _PAIR, "left"), f"{table}/ratings/batch={batch_id}")

    return _start(read_feed_stream(spark, source, max_files_per_trigger), merge, checkpoint, available_now)


def read_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The current rating of each key, deleted ones left out."""
    schema = "user_id bigint, item_id bigint, rating double, event_time timestamp, event_id bigint"
    row = F.max_by(F.struct("rating", "event_time", "event_id"), "batch").alias("row")
    latest = _stored(spark, f"{table}/ratings", schema=schema).groupBy(*_PAIR).agg(row)
    return latest.where("row.rating is not null").select(*_PAIR, "row.*")


def item_window_counts(spark: SparkSession, source: str, table: str, checkpoint: str, partitions: int,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       max_delay_hours: int = 24) -> StreamingQuery:
    """Stream per-(hour, item) counts and mean ratings, each hour emitted once it is final.

    Counted are events with an item, a rating in [0.5, 5] and an ingest time
    at most ``max_delay_hours`` after their event time.  ``partitions`` is the
    number of the log's partitions, within which ingest times never fall.  The
    log clock is the smallest, over all of them, of the largest ingest time
    read, so a partition that lags or has not been read yet holds it back.
    What the clock has passed is complete.  An hour is final once the clock
    passes its end by ``max_delay_hours``, and is then counted from the stored
    events into ``closed/batch=n``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_deliveries(batch, batch_id, f"{table}/events")
        seen = batch.groupBy("feed_partition").agg(F.max(F.unix_micros("ingest_time")).alias("seen"))
        write_once(seen, f"{table}/clocks/batch={batch_id}")
        before, now = (_clock(spark, f"{table}/clocks", upto, partitions) for upto in (batch_id - 1, batch_id))
        if now is None or now == before:
            return

        def closing(start: Column) -> Column:
            final_at = F.unix_micros(start) + (max_delay_hours + 1) * _MICROS_PER_HOUR
            return (final_at <= now) & (F.lit(before is None) | (final_at > (before or 0)))

        stored = _stored(spark, f"{table}/events", batch_id)
        named = stored.where(closing(utc_hour_start(F.col("event_time")))).select("event_id").distinct()
        events = first_deliveries(stored.join(named, "event_id", "left_semi"))
        write_once(item_hourly(events, max_delay_hours).where(closing(F.col("window_start"))), f"{table}/closed/batch={batch_id}")

    return _start(read_feed_stream(spark, source, max_files_per_trigger), step, checkpoint, available_now)


def _clock(spark: SparkSession, clocks: str, upto: int, partitions: int) -> int | None:
    """The log clock after batch ``upto`` in microseconds; none before all partitions have been read from."""
    seen = _stored(spark, clocks, upto, "feed_partition int, seen bigint").groupBy("feed_partition").agg(F.max("seen").alias("seen"))
    row = seen.agg(F.count("*").alias("n"), F.min("seen").alias("clock")).first()
    return row["clock"] if row["n"] >= partitions else None


def read_window_counts(spark: SparkSession, table: str, include_open: bool = True, max_delay_hours: int = 24) -> DataFrame:
    """Closed hours as emitted, plus (``include_open``) the other hours as the events stored so far have them."""
    schema = "window_start timestamp, item_id bigint, n_ratings bigint, mean_rating double"
    closed = _stored(spark, f"{table}/closed", schema=schema).drop("batch")
    if not include_open:
        return closed
    counts = item_hourly(read_events(spark, f"{table}/events"), max_delay_hours)
    return closed.unionByName(counts.join(closed.select("window_start").distinct(), "window_start", "left_anti"))
