SELECT model, 'user' AS side, count(*) AS n_vectors, count(DISTINCT user_id) AS n_ids,
       CAST(min(len(features)) AS INTEGER) AS min_len, CAST(max(len(features)) AS INTEGER) AS max_len,
       count(*) FILTER (WHERE list_bool_or(list_transform(features, lambda x: x IS NULL OR NOT isfinite(x)))) AS n_nonfinite
FROM user_vectors GROUP BY model
UNION ALL
SELECT model, 'item' AS side, count(*) AS n_vectors, count(DISTINCT item_id) AS n_ids,
       CAST(min(len(features)) AS INTEGER) AS min_len, CAST(max(len(features)) AS INTEGER) AS max_len,
       count(*) FILTER (WHERE list_bool_or(list_transform(features, lambda x: x IS NULL OR NOT isfinite(x)))) AS n_nonfinite
FROM item_vectors GROUP BY model
