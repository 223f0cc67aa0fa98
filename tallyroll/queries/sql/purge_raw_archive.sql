WITH archived AS (
    SELECT source_id, run_at,
        row_number() OVER (PARTITION BY source_id, run_at ORDER BY page_no, item_no) AS position, purged, item
    FROM (
        SELECT source_id, run_at, page_no, next_run_at IS NOT NULL AS purged,
            unnest(elements) AS item, generate_subscripts(elements, 1) AS item_no
        FROM {{page_answers}} JOIN {{accepted_runs}} USING (source_id, run_at)
    )
),
fields AS (
    SELECT source_id, run_at, position, unnest(map_entries(item::MAP(VARCHAR, JSON))) AS field
    FROM archived
    WHERE NOT purged AND json_type(item) = 'OBJECT'
),
others AS (
    SELECT source_id, run_at, position, count(DISTINCT path) AS paths
    FROM (
        SELECT *, field.key AS path FROM fields
        UNION ALL
        SELECT *, field.key || '.' || unnest(json_keys(field.value)) FROM fields
    )
    WHERE path NOT IN (
        'id', 'identificacao', 'identificacao.lotacao', 'identificacao.cargo',
        'requerimento', 'requerimento.nivel_rsc_pretendido'
    )
    GROUP BY ALL
)
SELECT source_id, run_at, position, record_id, unit_raw, job_raw, level_raw, purged,
    coalesce(paths, 0)::INTEGER AS other_paths
FROM archived
JOIN {{consolidate_pages}} USING (source_id, run_at, position)
LEFT JOIN others USING (source_id, run_at, position)
