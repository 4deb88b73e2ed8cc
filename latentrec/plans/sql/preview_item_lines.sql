SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS pos, file_name, line_no, line
FROM item_lines
ORDER BY file_name, line_no
LIMIT 3
