SELECT release_id, file_name, line_no AS row_no, column_no, column_name, nullif(cells[column_no], '') AS cell,
    if(regexp_full_match(cell, '-?\d{1,12}(\.\d+)?'), try_cast(cell AS DOUBLE), NULL) AS number
FROM {{csv_lines}} JOIN {{csv_columns}} USING (release_id, file_name)
WHERE line_no > 0
