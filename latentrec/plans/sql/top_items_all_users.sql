WITH uf AS (SELECT CAST(user_id AS INTEGER) AS id, features FROM user_vectors WHERE model = 'als_r5_v1'),
itf AS (SELECT CAST(item_id AS INTEGER) AS id, features FROM item_vectors WHERE model = 'als_r5_v1'), scored AS (
  SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
  FROM uf u CROSS JOIN itf i
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank FROM scored
)
SELECT user_id, rank, item_id, score FROM ranked WHERE rank <= 10
