WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY source_id) AS n,
        CASE WHEN file_name = 'raw_latest.json' THEN 1 WHEN starts_with(file_name, 'raw_') THEN 2 ELSE 3 END AS rank
    FROM raw_files
    WHERE ends_with(file_name, '.json')
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY rank, modified_at DESC, file_name DESC) = 1
)
SELECT source_id, coalesce(['latest', 'dated', 'other'][rank], 'none') AS tier, file_id, file_name, modified_at,
    coalesce(n, 0) AS candidates
FROM (SELECT DISTINCT source_id FROM raw_files) LEFT JOIN chosen USING (source_id)
