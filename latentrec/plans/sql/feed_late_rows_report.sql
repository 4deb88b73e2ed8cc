WITH events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
),
per_day AS (
  SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS day, count(*) AS n_rows,
         count(DISTINCT (feed_partition, feed_offset)) AS n_positions
  FROM rating_feed GROUP BY 1
),
firsts AS (
  SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS day, count(*) AS n_first,
         count(*) FILTER (WHERE ingest_time > event_time + INTERVAL 1 HOUR) AS n_late
  FROM events GROUP BY 1
)
SELECT p.day, p.n_rows, p.n_positions, coalesce(f.n_first, 0) AS n_first, coalesce(f.n_late, 0) AS n_late
FROM per_day p LEFT JOIN firsts f USING (day)
