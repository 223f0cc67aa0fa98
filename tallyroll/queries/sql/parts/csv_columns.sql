-- One row per header cell.
SELECT release_id, file_name, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS column_name
FROM {{csv_lines}}
WHERE line_no = 0
