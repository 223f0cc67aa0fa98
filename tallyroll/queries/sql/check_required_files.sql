SELECT release_id, file_name, size_bytes,
    CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty' ELSE 'present' END AS state,
    state = 'present' AS passed
FROM (
    SELECT DISTINCT release_id,
        unnest([
            'fato_anonimo.csv', 'agg_campus_mes.csv', 'agg_cargo_nivel.csv', 'agg_institucional_mes.csv',
            'agg_summary.json'
        ]) AS file_name
    FROM release_files
)
LEFT JOIN (SELECT release_id, file_name, coalesce(strlen(content), 0) AS size_bytes FROM release_files)
    USING (release_id, file_name)
