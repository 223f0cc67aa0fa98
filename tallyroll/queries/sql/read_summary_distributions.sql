WITH entries AS (
    SELECT release_id, dimension, unnest(map_entries(try_cast(section AS MAP(VARCHAR, JSON)))) AS entry
    FROM (
        SELECT release_id, unnest(['level', 'unit_type', 'job_class']) AS dimension,
            unnest(document -> ['distribuicao_niveis', 'distribuicao_tipo_campus', 'distribuicao_classes'])
                AS section
        FROM {{summaries}}
    )
)
SELECT * EXCLUDE whole, if(whole = 0, 0, round_even(records / whole * 100 * 10, 0) / 10) AS share_pct
FROM (
    SELECT release_id, dimension, entry.key AS label, try_cast(entry.value AS BIGINT) AS records,
        sum(records) OVER (PARTITION BY release_id, dimension) AS whole
    FROM entries
    WHERE json_type(entry.value) LIKE '%BIGINT'
)
