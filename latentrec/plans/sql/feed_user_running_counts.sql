WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
)
SELECT user_id, count(*) AS n_events, count(rating) AS n_rated,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
