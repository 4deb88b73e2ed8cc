WITH uf AS (SELECT CAST(user_id AS INTEGER) AS id, features FROM user_vectors WHERE model = 'als_r5_v1'),
itf AS (SELECT CAST(item_id AS INTEGER) AS id, features FROM item_vectors WHERE model = 'als_r5_v1'), scored AS (
  SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
  FROM uf u CROSS JOIN itf i
), item_parse AS (
  SELECT file_name, line_no, p,
         coalesce(len(p) >= 2 AND regexp_full_match(p[1], '[+-]?[0-9]+')
                  AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL, false) AS ok
  FROM (SELECT *, string_split(rtrim(line, '|'), '|') AS p FROM item_lines)
), items AS (
  SELECT file_name, line_no, CAST(p[1] AS INTEGER) AS item_id, p[2] AS title FROM item_parse WHERE ok
), concat_titles AS (
  SELECT item_id, string_agg(title, '' ORDER BY file_name, line_no) AS title FROM items GROUP BY item_id
),
asked AS (SELECT DISTINCT CAST(item_id AS INTEGER) AS item_id FROM score_pairs WHERE item_id IS NOT NULL),
ranked AS (
  SELECT s.*, CAST(row_number() OVER (PARTITION BY s.item_id ORDER BY s.score DESC, s.user_id) AS INTEGER) AS rank
  FROM scored s JOIN asked a USING (item_id)
)
SELECT r.item_id, r.rank, r.user_id, coalesce(t.title, '') AS title, r.score,
       'movie: ' || coalesce(t.title, '') || ', recommended user: ' || r.user_id || ', rating: ' || CAST(round(score, 4) AS DECIMAL(38,4)) AS line
FROM ranked r LEFT JOIN concat_titles t USING (item_id)
WHERE r.rank <= 10
