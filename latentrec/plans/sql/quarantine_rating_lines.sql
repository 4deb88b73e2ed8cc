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
), lenient AS (
  SELECT file_name, line_no, p,
         coalesce(len(p) >= 3
           AND regexp_full_match(p[1], ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(p[1], ' ') AS INTEGER) IS NOT NULL
           AND regexp_full_match(p[2], ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(p[2], ' ') AS INTEGER) IS NOT NULL
           AND regexp_full_match(p[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(p[3] AS DOUBLE)), false) AS ok
  FROM (SELECT *, string_split(line, chr(9)) AS p FROM rating_lines)
)
SELECT s.file_name, s.line_no, s.ok AS strict_ok, l.ok AS lenient_ok,
       CASE WHEN s.ok THEN CAST(s.p[1] AS INTEGER) WHEN l.ok THEN CAST(trim(l.p[1], ' ') AS INTEGER) END AS user_id,
       CASE WHEN s.ok THEN CAST(s.p[2] AS INTEGER) WHEN l.ok THEN CAST(trim(l.p[2], ' ') AS INTEGER) END AS item_id,
       CASE WHEN s.ok THEN CAST(s.p[3] AS DOUBLE) WHEN l.ok THEN CAST(l.p[3] AS DOUBLE) END AS rating
FROM strict s JOIN lenient l USING (file_name, line_no)
