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
), reqs AS (
  SELECT request_id, mode, target, k,
         CASE WHEN regexp_full_match(target, '[+-]?[0-9]+') THEN TRY_CAST(target AS INTEGER) END AS id
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM rec_requests) WHERE rn = 1
), checked AS (
  SELECT r.*,
         CASE WHEN r.mode IS NULL OR r.mode NOT IN ('--U', '--M') THEN 'bad_mode'
              WHEN r.id IS NULL THEN 'bad_target'
              WHEN r.mode = '--U' AND r.id NOT IN (SELECT id FROM uf) THEN 'unknown_id'
              WHEN r.mode = '--M' AND r.id NOT IN (SELECT id FROM itf) THEN 'unknown_id'
         END AS reason
  FROM reqs r
),
by_user AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
  FROM scored WHERE user_id IN (SELECT id FROM checked WHERE reason IS NULL AND mode = '--U')
),
by_item AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id) AS INTEGER) AS rank
  FROM scored WHERE item_id IN (SELECT id FROM checked WHERE reason IS NULL AND mode = '--M')
),
answers AS (
  SELECT c.request_id, c.mode, b.rank, b.user_id, b.item_id, b.score
  FROM checked c JOIN by_user b ON c.mode = '--U' AND b.user_id = c.id AND b.rank <= c.k WHERE c.reason IS NULL
  UNION ALL
  SELECT c.request_id, c.mode, b.rank, b.user_id, b.item_id, b.score
  FROM checked c JOIN by_item b ON c.mode = '--M' AND b.item_id = c.id AND b.rank <= c.k WHERE c.reason IS NULL
)
SELECT a.request_id, a.mode, a.rank, a.user_id, a.item_id, coalesce(t.title, '') AS title, a.score
FROM answers a LEFT JOIN concat_titles t USING (item_id)
