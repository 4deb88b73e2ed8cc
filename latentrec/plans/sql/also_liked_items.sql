WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
), current AS (
  SELECT user_id, item_id, rating, event_time, event_id
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
  WHERE rn = 1 AND rating IS NOT NULL
), likes AS (
  SELECT user_id, item_id FROM current WHERE rating BETWEEN 4 AND 5
), sizes AS (
  SELECT item_id, count(*) AS n FROM likes GROUP BY item_id
), pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
), ranked AS (
  SELECT p.*, p.n_common / (s.n + o.n - p.n_common) AS overlap
  FROM pairs p JOIN sizes s ON s.item_id = p.item_id JOIN sizes o ON o.item_id = p.other_item_id
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, n_common, overlap
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY overlap DESC, other_item_id) AS rank FROM ranked)
WHERE rank <= 10
