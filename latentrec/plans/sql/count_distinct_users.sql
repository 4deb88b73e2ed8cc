WITH lenient AS (
  SELECT file_name, line_no, p,
         coalesce(len(p) >= 3
           AND regexp_full_match(p[1], ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(p[1], ' ') AS INTEGER) IS NOT NULL
           AND regexp_full_match(p[2], ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(p[2], ' ') AS INTEGER) IS NOT NULL
           AND regexp_full_match(p[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(p[3] AS DOUBLE)), false) AS ok
  FROM (SELECT *, string_split(line, chr(9)) AS p FROM rating_lines)
)
SELECT count(DISTINCT CAST(trim(p[1], ' ') AS INTEGER)) AS n_users FROM lenient WHERE ok
