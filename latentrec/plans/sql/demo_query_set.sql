WITH uf AS (SELECT CAST(user_id AS INTEGER) AS id, features FROM user_vectors WHERE model = 'als_r10_v2'),
itf AS (SELECT CAST(item_id AS INTEGER) AS id, features FROM item_vectors WHERE model = 'als_r10_v2'), scored AS (
  SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
  FROM uf u CROSS JOIN itf i
),
by_user AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS rank FROM scored WHERE user_id = 100
),
by_item AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, user_id) AS INTEGER) AS rank FROM scored WHERE item_id = 200
)
SELECT 'items_for_user' AS question, rank, user_id, item_id, score FROM by_user WHERE rank <= 5
UNION ALL
SELECT 'score' AS question, CAST(1 AS INTEGER) AS rank, user_id, item_id, score FROM scored WHERE user_id = 100 AND item_id = 1311
UNION ALL
SELECT 'users_for_item' AS question, rank, user_id, item_id, score FROM by_item WHERE rank <= 5
