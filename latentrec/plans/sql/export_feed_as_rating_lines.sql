WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
), current AS (
  SELECT user_id, item_id, rating, event_time, event_id
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
  WHERE rn = 1 AND rating IS NOT NULL
)
SELECT user_id, item_id,
       user_id || chr(9) || item_id || chr(9) || printf('%.1f', rating) || chr(9) || CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS line
FROM current
WHERE rating BETWEEN 0.5 AND 5
  AND user_id BETWEEN -2147483648 AND 2147483647 AND item_id BETWEEN -2147483648 AND 2147483647
