WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
), current AS (
  SELECT user_id, item_id, rating, event_time, event_id
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
  WHERE rn = 1 AND rating IS NOT NULL
),
u AS (SELECT user_id, features AS x FROM user_vectors WHERE model = 'als_r5_v1'),
i AS (SELECT item_id, features AS y FROM item_vectors WHERE model = 'als_r5_v1'),
r AS (
  SELECT c.user_id, u.x, i.y, list_dot_product(u.x, i.y) - c.rating AS e
  FROM current c JOIN u USING (user_id) JOIN i USING (item_id)
  WHERE c.rating BETWEEN 0.5 AND 5
),
g AS (
  SELECT user_id, count(*) AS n, any_value(x) AS x,
         sum(e * y[1]) AS s1, sum(e * y[2]) AS s2, sum(e * y[3]) AS s3, sum(e * y[4]) AS s4, sum(e * y[5]) AS s5
  FROM r GROUP BY user_id
)
SELECT user_id, n AS n_ratings,
       greatest(abs(s1 / n + 0.1 * x[1]), abs(s2 / n + 0.1 * x[2]), abs(s3 / n + 0.1 * x[3]),
                abs(s4 / n + 0.1 * x[4]), abs(s5 / n + 0.1 * x[5])) AS max_abs_grad
FROM g
