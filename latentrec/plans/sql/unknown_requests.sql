WITH uf AS (SELECT CAST(user_id AS INTEGER) AS id, features FROM user_vectors WHERE model = 'als_r5_v1'),
itf AS (SELECT CAST(item_id AS INTEGER) AS id, features FROM item_vectors WHERE model = 'als_r5_v1'), reqs AS (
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
)
SELECT request_id, reason FROM checked WHERE reason IS NOT NULL
