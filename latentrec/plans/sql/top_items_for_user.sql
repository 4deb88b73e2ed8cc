WITH uf AS (SELECT CAST(user_id AS INTEGER) AS id, features FROM user_vectors WHERE model = 'als_r5_v1'),
itf AS (SELECT CAST(item_id AS INTEGER) AS id, features FROM item_vectors WHERE model = 'als_r5_v1'), scored AS (
  SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
  FROM uf u CROSS JOIN itf i
),
asked AS (SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id FROM score_pairs WHERE user_id IS NOT NULL),
ranked AS (
  SELECT s.*, CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.item_id) AS INTEGER) AS rank
  FROM scored s JOIN asked a USING (user_id)
)
SELECT user_id, rank, item_id, score FROM ranked WHERE rank <= 10
