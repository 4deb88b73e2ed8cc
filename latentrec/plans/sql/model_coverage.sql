WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
),
au AS (SELECT DISTINCT user_id AS id FROM events WHERE user_id IS NOT NULL),
ai AS (SELECT DISTINCT item_id AS id FROM events WHERE item_id IS NOT NULL)
SELECT m.model, 'user' AS side, (SELECT count(*) FROM au) AS n_active,
       (SELECT count(*) FROM au WHERE id IN (SELECT user_id FROM user_vectors v WHERE v.model = m.model)) AS n_covered
FROM (SELECT DISTINCT model FROM user_vectors) m
UNION ALL
SELECT m.model, 'item' AS side, (SELECT count(*) FROM ai) AS n_active,
       (SELECT count(*) FROM ai WHERE id IN (SELECT item_id FROM item_vectors v WHERE v.model = m.model)) AS n_covered
FROM (SELECT DISTINCT model FROM item_vectors) m
