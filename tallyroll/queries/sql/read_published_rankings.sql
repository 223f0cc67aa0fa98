WITH readable AS {{summaries}},
entries AS (
    SELECT release_id, ranking, generate_subscripts(items, 1) AS row_no, unnest(items) AS item
    FROM (
        SELECT release_id, unnest(['unit', 'job']) AS ranking,
            unnest([json_extract(document, '$.ranking_campi[*]'), json_extract(document, '$.top_cargos[*]')])
                AS items
        FROM readable
    )
),
in_summary AS (
    SELECT release_id, ranking, row_no, 'summary' AS origin,
        map_from_entries([
            (name, if(json_type(item, name) = 'VARCHAR', nullif(item ->> name, ''), NULL))
            FOR name IN json_keys(item)
        ]) AS texts,
        map_from_entries([
            (name, try_cast(json_extract(item, name)::VARCHAR AS DOUBLE)) FOR name IN json_keys(item)
        ]) AS numbers,
        map_from_entries([
            (name, try_cast(regexp_extract(json_extract(item, name), '^-?\d+$') AS BIGINT))
            FOR name IN json_keys(item)
        ]) AS integers
    FROM entries
),
in_tables AS (
    SELECT release_id, if(file_name = 'agg_campus_mes.csv', 'unit', 'job') AS ranking, row_no, 'csv' AS origin,
        texts, numbers, integers
    FROM {{csv_rows}}
    WHERE file_name IN ('agg_campus_mes.csv', 'agg_cargo_nivel.csv')
)
SELECT release_id, ranking, row_no, origin,
    texts[if(ranking = 'unit', 'campus', 'cargo')] AS label,
    texts[if(ranking = 'unit', 'tipo_campus', 'classe_cargo')] AS category,
    if(
        ranking = 'unit',
        coalesce(integers['total_processos'], integers['total'], 0),
        coalesce(integers['total_avaliados'], integers['total'], integers['total_processos'], 0)
    ) AS records,
    integers['total_ativos'] AS population,
    coalesce(numbers['participacao_pct'], if(total > 0, round_even(records / total * 100 * 10, 0) / 10, NULL))
        AS share_pct
FROM (FROM in_summary UNION ALL FROM in_tables ANTI JOIN in_summary USING (release_id, ranking))
LEFT JOIN readable USING (release_id)
