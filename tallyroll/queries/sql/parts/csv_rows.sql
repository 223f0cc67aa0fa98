-- One row per data row, with maps from column name to the cell as text, as a number and as an integer.
SELECT release_id, file_name, row_no,
    map_from_entries(list((column_name, cell))) AS texts,
    map_from_entries(list((column_name, number))) AS numbers,
    map_from_entries(list((column_name, if(contains(cell, '.'), NULL, number::BIGINT)))) AS integers
FROM (
    SELECT *
    FROM {{read_release_cells}}
    QUALIFY column_no = min(column_no) OVER (PARTITION BY release_id, file_name, column_name)
)
GROUP BY ALL
