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
)
SELECT file_name, line_no, user_id, item_id, rating FROM valid
