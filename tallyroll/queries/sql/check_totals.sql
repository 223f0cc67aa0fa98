WITH claimed AS (
    SELECT release_id, file_name,
        if(
            count(texts['total_processos']) = count(integers['total_processos']),
            coalesce(sum(integers['total_processos']), 0)::BIGINT,
            NULL
        ) AS observed
    FROM (SELECT DISTINCT release_id, file_name FROM {{csv_columns}} WHERE column_name = 'total_processos')
    LEFT JOIN {{csv_rows}} USING (release_id, file_name)
    GROUP BY ALL
    UNION ALL
    SELECT release_id, 'agg_summary.json', total FROM {{summaries}}
)
SELECT release_id, file_name, observed, expected, coalesce(observed = expected, false) AS passed
FROM {{check_required_files}}
LEFT JOIN claimed USING (release_id, file_name)
LEFT JOIN (
    SELECT release_id, max(line_no) AS expected
    FROM {{csv_lines}}
    WHERE file_name = 'fato_anonimo.csv'
    GROUP BY release_id
) USING (release_id)
WHERE file_name != 'fato_anonimo.csv'
