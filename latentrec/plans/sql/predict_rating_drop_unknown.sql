WITH uf AS (SELECT CAST(user_id AS INTEGER) AS id, features FROM user_vectors WHERE model = 'als_r10_v2'),
itf AS (SELECT CAST(item_id AS INTEGER) AS id, features FROM item_vectors WHERE model = 'als_r10_v2')
SELECT p.pair_id, u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
FROM score_pairs p JOIN uf u ON CAST(u.id AS BIGINT) = p.user_id JOIN itf i ON CAST(i.id AS BIGINT) = p.item_id
