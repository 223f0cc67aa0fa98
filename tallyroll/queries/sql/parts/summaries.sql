-- The readable summaries and the total that each states.
SELECT release_id, document,
    try_cast(regexp_extract(document -> '$.meta.total_geral_avaliados', '^-?\d+$') AS BIGINT) AS total
FROM (
    SELECT release_id, if(json_valid(content), content, NULL)::JSON AS document
    FROM release_files
    WHERE file_name = 'agg_summary.json'
)
WHERE json_type(document) = 'OBJECT'
