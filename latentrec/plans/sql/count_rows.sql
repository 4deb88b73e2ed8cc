SELECT 'ratings' AS source, count(*) AS n_lines FROM rating_lines
UNION ALL
SELECT 'items' AS source, count(*) AS n_lines FROM item_lines
