WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
),
counts AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, item_id, count(*) AS n_ratings
  FROM events
  WHERE item_id IS NOT NULL AND rating IS NOT NULL AND ingest_time <= event_time + INTERVAL 24 HOUR
  GROUP BY 1, 2
)
SELECT day, rank, item_id, n_ratings
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10
