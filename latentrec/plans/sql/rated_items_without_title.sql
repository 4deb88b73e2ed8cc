WITH strict AS (
  SELECT file_name, line_no, line, p,
         coalesce(len(p) = 4
           AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL
           AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
           AND regexp_full_match(p[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(p[3] AS DOUBLE)), false) AS ok
  FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS p FROM rating_lines)
), valid AS (
  SELECT file_name, line_no, CAST(p[1] AS INTEGER) AS user_id, CAST(p[2] AS INTEGER) AS item_id,
         CAST(p[3] AS DOUBLE) AS rating
  FROM strict WHERE ok
), item_parse AS (
  SELECT file_name, line_no, p,
         coalesce(len(p) >= 2 AND regexp_full_match(p[1], '[+-]?[0-9]+')
                  AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL, false) AS ok
  FROM (SELECT *, string_split(rtrim(line, '|'), '|') AS p FROM item_lines)
), items AS (
  SELECT file_name, line_no, CAST(p[1] AS INTEGER) AS item_id, p[2] AS title FROM item_parse WHERE ok
), concat_titles AS (
  SELECT item_id, string_agg(title, '' ORDER BY file_name, line_no) AS title FROM items GROUP BY item_id
), events AS (
  SELECT event_id, user_id, item_id, rating, event_time, ingest_time, channel, feed_partition, feed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed) WHERE rn = 1
),
exported AS (SELECT CAST(item_id AS BIGINT) AS item_id, count(*) AS n_export FROM valid GROUP BY 1),
fed AS (SELECT item_id, count(*) AS n_feed FROM events WHERE item_id IS NOT NULL GROUP BY 1),
rated AS (
  SELECT coalesce(e.item_id, f.item_id) AS item_id, coalesce(e.n_export, 0) AS n_export, coalesce(f.n_feed, 0) AS n_feed
  FROM exported e FULL JOIN fed f ON e.item_id = f.item_id
)
SELECT item_id, CAST(n_export AS BIGINT) AS n_export, CAST(n_feed AS BIGINT) AS n_feed
FROM rated WHERE item_id NOT IN (SELECT CAST(item_id AS BIGINT) FROM items)
