WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
)
SELECT date_trunc('hour', event_time) AS window_start, item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM events
WHERE item_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND ingest_time <= event_time + INTERVAL 24 HOUR
GROUP BY 1, 2
