-- The cells of every non-empty line of the four CSV tables; the header is line 0.
SELECT release_id, file_name, line_no,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
FROM (
    SELECT release_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line != '') AS lines
        FROM release_files
        WHERE file_name IN (
            'fato_anonimo.csv', 'agg_campus_mes.csv', 'agg_cargo_nivel.csv', 'agg_institucional_mes.csv'
        )
    )
)
