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
), seen AS (
  SELECT user_id, item_id FROM valid
  UNION SELECT user_id, item_id
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, feed_partition, feed_offset) AS rn
        FROM rating_feed)
  WHERE rn = 1 AND user_id IS NOT NULL AND item_id IS NOT NULL
), ranked AS (
  SELECT u.user_id, i.item_id, list_dot_product(u.features, i.features) AS score,
         CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY list_dot_product(u.features, i.features) DESC, i.item_id)
              AS INTEGER) AS rank
  FROM user_vectors u JOIN item_vectors i ON u.model = 'als_r5_v1' AND i.model = 'als_r5_v1'
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = i.item_id)
)
SELECT r.user_id, r.rank, r.item_id, coalesce(t.title, '') AS title, r.score
FROM ranked r LEFT JOIN concat_titles t ON t.item_id = r.item_id WHERE r.rank <= 10
