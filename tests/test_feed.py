"""Feed operators and streaming jobs on small hand-made deliveries."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from latentrec.operators import feed as feed_ops
from latentrec.streaming import feed as feed_stream

SCHEMA = feed_ops.FEED_SCHEMA
T0 = dt.datetime(2020, 1, 1, 10, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# (event_id, user, item, rating, event_time, ingest_time, channel, partition, offset)
ROWS = [
    (1, 10, 100, 4.0, ts(0), ts(0.1), "web", 0, 0),
    (1, 10, 100, 4.0, ts(0), ts(5), "web", 1, 7),  # re-delivery, later
    (2, 10, 100, 2.0, ts(1), ts(1.1), "ios", 0, 1),  # re-rating of the same pair
    (2, 10, 100, 2.0, ts(1), ts(1.1), "ios", 0, 1),  # exact replay
    (3, 11, 100, None, ts(2), ts(2.2), None, 1, 0),  # rating withdrawn
    (4, 11, 100, 3.5, ts(1.5), ts(1.6), " TV", 0, 2),  # earlier than the withdrawal
    (5, None, 101, 3.0, ts(3), ts(3.1), "web", 0, 3),
    (6, 12, None, 3.0, ts(3), ts(3.1), "web", 0, 4),
    (7, 12, 101, 7.0, ts(3), ts(3.1), "web", 0, 5),
    (8, 12, 102, 1.0, ts(4), ts(40), "android", 1, 1),  # more than a day late
    (9, 13, 102, 5.0, ts(5), ts(4), "web", 1, 2),  # stamped after ingest
    (10, 14, 103, 2.0, ts(6), ts(6.1), "web", 0, 6),
    (10, 14, 104, 5.0, ts(6), ts(9), "web", 1, 3),  # made-up re-delivery with altered content
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_first_deliveries(feed):
    got = {r["event_id"]: r for r in feed_ops.first_deliveries(feed).collect()}
    assert len(got) == 10
    assert got[1]["ingest_time"] == ts(0.1)
    assert (got[10]["item_id"], got[10]["rating"]) == (103, 2.0)
    assert got[3]["rating"] is None and got[3]["channel"] is None


def test_current_ratings(feed):
    current = feed_ops.current_ratings(feed_ops.first_deliveries(feed))
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["event_id"]) for r in current.collect()}
    assert got == {(10, 100): (2.0, 2), (12, 101): (7.0, 7), (12, 102): (1.0, 8), (13, 102): (5.0, 9), (14, 103): (2.0, 10)}


def test_quarantine(feed):
    got = {r["event_id"]: r["reason"] for r in feed_ops.quarantined(feed_ops.first_deliveries(feed)).collect()}
    assert got == {5: "null_user", 6: "null_item", 7: "bad_rating"}


def test_hourly_and_trending(feed):
    events = feed_ops.first_deliveries(feed)
    hourly = {(r["window_start"], r["item_id"]): r["n_ratings"] for r in feed_ops.item_hourly(events).collect()}
    assert (ts(0), 100) in hourly and (ts(4), 102) not in hourly and (ts(5), 102) in hourly
    trend = feed_ops.trending_daily(events, top=1).collect()
    assert [(r["rank"], r["item_id"], r["n_ratings"]) for r in trend] == [(1, 100, 3)]


def test_late_rows(feed):
    (r,) = feed_ops.late_rows_by_day(feed).where(F.col("day") == dt.date(2020, 1, 1)).collect()
    assert (r["n_rows"], r["n_positions"], r["n_first"]) == (12, 11, 9)
    assert r["n_late"] == 0


def _write_parts(spark, rows, folder, parts):
    for i, chunk in enumerate(parts):
        spark.createDataFrame([rows[j] for j in chunk], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_survives_restart(spark, feed):
    base = tempfile.mkdtemp(prefix="feed-stream-", dir="/tmp")
    src, table, ckpt = f"{base}/src", f"{base}/events", f"{base}/ckpt"
    # The later re-delivery of event 1 arrives first; its first delivery comes in a later file.
    _write_parts(spark, ROWS, src, [[1, 2, 3, 4, 5, 12]])
    feed_stream.ingest_events(spark, src, table, ckpt).awaitTermination()
    _write_parts(spark, ROWS, src, [[0, 6, 7, 8, 9, 10, 3, 11]])
    feed_stream.ingest_events(spark, src, table, ckpt).awaitTermination()
    feed_stream.ingest_events(spark, src, table, ckpt).awaitTermination()
    got = feed_stream.read_events(spark, table)
    expected = feed_ops.first_deliveries(feed)
    assert got.count() == 10
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


FIRST, SECOND = ([i for i, row in enumerate(ROWS) if row[7] == partition] for partition in (0, 1))
# The withdrawal of (11, 100) before the rating that it overrides, an altered re-delivery before its first
# delivery, and one file for each log partition, in both orders.
ORDERS = [[[2, 4], [0, 1, 3, 2, 12], [5, 6, 7, 8, 9, 10, 11]], [[12], [11], [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], [FIRST, SECOND], [SECOND, FIRST]]


@pytest.mark.parametrize("order", ORDERS)
def test_upsert_stream_merges_and_deletes(spark, feed, order):
    base = tempfile.mkdtemp(prefix="feed-upsert-", dir="/tmp")
    src, table, ckpt = f"{base}/src", f"{base}/ratings", f"{base}/ckpt"
    for part in [*order, order[0]]:
        _write_parts(spark, ROWS, src, [part])
        feed_stream.upsert_ratings(spark, src, table, ckpt).awaitTermination()
    got = feed_stream.read_ratings(spark, table)
    expected = feed_ops.current_ratings(feed_ops.first_deliveries(feed))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    keys = spark.read.parquet(f"{table}/ratings").groupBy("user_id", "item_id", "batch").count()
    assert keys.where("count > 1").count() == 0


@pytest.mark.parametrize("order", [[FIRST, SECOND], [SECOND, FIRST]])
def test_window_counts_do_not_depend_on_the_order_of_partitions(spark, feed, order):
    base = tempfile.mkdtemp(prefix="feed-partitions-", dir="/tmp")
    src, table, ckpt = f"{base}/src", f"{base}/counts", f"{base}/ckpt"
    # Two events two days on let the clock pass all hours before.
    later = [(90 + p, 20, 200, 4.0, ts(90), ts(90.5), "web", p, 99) for p in (0, 1)]
    rows = ROWS + later
    for i, part in enumerate(order):
        _write_parts(spark, rows, src, [[*part, len(ROWS) + rows[part[0]][7]]])
        feed_stream.item_window_counts(spark, src, table, ckpt, partitions=2).awaitTermination()
        assert (feed_stream.read_window_counts(spark, table, include_open=False).count() > 0) == (i == 1)
    expected = feed_ops.item_hourly(feed_ops.first_deliveries(spark.createDataFrame(rows, SCHEMA)))
    got = feed_stream.read_window_counts(spark, table)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    closed = feed_stream.read_window_counts(spark, table, include_open=False)
    assert closed.exceptAll(expected.where(F.col("window_start") < F.lit(ts(60)))).count() == 0


def test_window_counts_stream_emits_closed_windows(spark):
    base = tempfile.mkdtemp(prefix="feed-windows-", dir="/tmp")
    src, table, ckpt = f"{base}/src", f"{base}/counts", f"{base}/ckpt"
    early = [
        (21, 1, 100, 4.0, ts(0.2), ts(0.3), "web", 0, 0),
        (22, 2, 100, 2.0, ts(0.7), ts(0.8), "web", 0, 1),
        (22, 2, 100, 2.0, ts(0.7), ts(30.0), "web", 1, 0),  # re-delivery, would be late
        (23, 3, 101, 5.0, ts(1.5), ts(1.6), "web", 0, 2),
        (24, 4, 101, 9.0, ts(1.6), ts(1.7), "web", 0, 3),  # out of range
        (26, 6, 101, 3.0, ts(90), ts(1.8), "web", 1, 1),  # stamped far after ingest
    ]
    late = [(25, 5, 102, 3.0, ts(30), ts(30.1), "web", 0, 4), (27, 7, 102, 4.0, ts(29.5), ts(30.2), "web", 1, 2)]
    spark.createDataFrame(early, SCHEMA).coalesce(1).write.parquet(src)
    feed_stream.item_window_counts(spark, src, table, ckpt, partitions=2).awaitTermination()
    assert feed_stream.read_window_counts(spark, table, include_open=False).count() == 0
    spark.createDataFrame(late, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    feed_stream.item_window_counts(spark, src, table, ckpt, partitions=2).awaitTermination()
    feed_stream.item_window_counts(spark, src, table, ckpt, partitions=2).awaitTermination()
    closed = {(r["window_start"], r["item_id"]): (r["n_ratings"], r["mean_rating"])
              for r in feed_stream.read_window_counts(spark, table, include_open=False).collect()}
    assert closed == {(ts(0), 100): (2, 3.0), (ts(1), 101): (1, 5.0)}
    everything = feed_stream.read_window_counts(spark, table)
    events = feed_ops.first_deliveries(spark.createDataFrame(early + late, SCHEMA))
    expected = feed_ops.item_hourly(events)
    assert everything.exceptAll(expected).count() == 0 and expected.exceptAll(everything).count() == 0
