SELECT release_id, coalesce(texts['campus'], '') AS unit,
    coalesce(sum(integers['total_processos']) FILTER (file_name = 'agg_campus_mes.csv'), 0)::BIGINT AS published,
    count(*) FILTER (file_name = 'fato_anonimo.csv') AS recounted,
    published - recounted AS difference
FROM {{csv_rows}}
WHERE release_id IN (
    SELECT release_id FROM release_files WHERE file_name = 'fato_anonimo.csv' AND content != ''
    INTERSECT
    SELECT release_id FROM release_files WHERE file_name = 'agg_campus_mes.csv' AND content != ''
)
GROUP BY release_id, unit
HAVING difference != 0
