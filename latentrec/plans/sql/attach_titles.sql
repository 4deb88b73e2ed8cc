WITH item_parse AS (
  SELECT file_name, line_no, p,
         coalesce(len(p) >= 2 AND regexp_full_match(p[1], '[+-]?[0-9]+')
                  AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL, false) AS ok
  FROM (SELECT *, string_split(rtrim(line, '|'), '|') AS p FROM item_lines)
), items AS (
  SELECT file_name, line_no, CAST(p[1] AS INTEGER) AS item_id, p[2] AS title FROM item_parse WHERE ok
), concat_titles AS (
  SELECT item_id, string_agg(title, '' ORDER BY file_name, line_no) AS title FROM items GROUP BY item_id
)
SELECT p.pair_id, p.item_id, coalesce(t.title, '') AS title
FROM score_pairs p LEFT JOIN concat_titles t ON CAST(t.item_id AS BIGINT) = p.item_id
