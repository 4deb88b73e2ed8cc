WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
)
SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS day, u.model, count(*) AS n_scored,
       sqrt(avg((e.rating - list_dot_product(u.features, i.features)) ^ 2)) AS rmse
FROM events e
JOIN user_vectors u ON u.user_id = e.user_id
JOIN item_vectors i ON i.item_id = e.item_id AND i.model = u.model
WHERE e.rating BETWEEN 0.5 AND 5
GROUP BY 1, 2
