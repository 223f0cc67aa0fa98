WITH facts AS MATERIALIZED (SELECT source_id, unit, job FROM {{current_facts}}),
people AS MATERIALIZED (
    SELECT source_id, regexp_replace(unit, '[\r\n]', ' ', 'g') AS unit, regexp_replace(job, '[\r\n]', ' ', 'g') AS job,
        is_fact, bool_or(NOT is_fact) OVER (PARTITION BY source_id) AS has_roster
    FROM (
        SELECT *, true AS is_fact FROM facts
        UNION ALL
        SELECT source_id, unit, job, false FROM {{load_roster}} WHERE source_id IN (SELECT source_id FROM facts)
    )
)
SELECT source_id, 'agg_campus_mes.csv' AS file_name, unit AS label, count(*) FILTER (is_fact) AS records,
    if(has_roster, count(*) FILTER (NOT is_fact), NULL) AS population,
    if(
        has_roster,
        'campus,tipo_campus,total_ativos,total_processos,taxa_adesao_pct,participacao_pct,total',
        'campus,tipo_campus,total_processos,participacao_pct,total'
    ) AS header
FROM people GROUP BY source_id, unit, has_roster
UNION ALL
SELECT source_id, 'fato_anonimo.csv', job, count(*), NULL,
    'id_anonimo,campus,tipo_campus,cargo,classe_cargo,nivel_pretendido,nivel_reconhecido,status'
FROM people WHERE is_fact GROUP BY source_id, job
UNION ALL
SELECT source_id, 'agg_cargo_nivel.csv', job, count(*), NULL,
    'cargo,classe_cargo,nivel_pretendido,nivel_reconhecido,total_processos'
FROM people WHERE is_fact GROUP BY source_id, job
UNION ALL
SELECT source_id, 'agg_institucional_mes.csv', '', count(*) FILTER (is_fact),
    if(has_roster, count(*) FILTER (NOT is_fact), 1360),
    'total_processos,total_tae_ativos,taxa_cobertura_global_pct,saldo_potencial_restante,total_campi,total_cargos'
FROM people GROUP BY source_id, has_roster
UNION ALL
SELECT source_id, 'agg_summary.json', job, count(*) FILTER (is_fact),
    if(has_roster, count(*) FILTER (NOT is_fact), NULL), NULL
FROM people GROUP BY source_id, job, has_roster
