WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
),
ev AS (SELECT user_id, item_id, rating FROM events
       WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 0.5 AND 5),
models AS (SELECT DISTINCT model FROM user_vectors),
scored AS (
  SELECT m.model, e.rating, list_dot_product(u.features, i.features) AS pred
  FROM models m CROSS JOIN ev e
  LEFT JOIN user_vectors u ON u.model = m.model AND u.user_id = e.user_id
  LEFT JOIN item_vectors i ON i.model = m.model AND i.item_id = e.item_id
)
SELECT model, count(pred) AS n_scored, count(*) - count(pred) AS n_skipped,
       sqrt(avg((rating - pred) * (rating - pred))) AS rmse
FROM scored GROUP BY model
