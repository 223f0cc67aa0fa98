SELECT release_id, coalesce(ranked, 0) AS records, coalesce(active, 0) AS units,
    try_cast(regexp_extract(document -> '$.meta.total_tae_ativos', '^-?\d+$') AS BIGINT) AS population,
    try_cast((document -> '$.meta.taxa_cobertura_global_pct')::VARCHAR AS DOUBLE) AS coverage_pct,
    try_cast(regexp_extract(document -> '$.meta.total_cargos_atendidos', '^-?\d+$') AS BIGINT) AS jobs,
    try_cast(regexp_extract(document -> '$.meta.total_cargos_existentes', '^-?\d+$') AS BIGINT) AS jobs_existing,
    top_level,
    if(total > 0, round_even(top_records / total * 100 * 10, 0) / 10, NULL) AS top_level_pct
FROM {{summaries}}
LEFT JOIN (
    SELECT release_id, sum(records)::BIGINT AS ranked, count(*) FILTER (records > 0) AS active
    FROM {{read_published_rankings}}
    WHERE ranking = 'unit'
    GROUP BY release_id
) USING (release_id)
LEFT JOIN (
    SELECT release_id, first(label ORDER BY records DESC, label) AS top_level, max(records) AS top_records
    FROM {{read_summary_distributions}}
    WHERE dimension = 'level'
    GROUP BY release_id
) USING (release_id)
