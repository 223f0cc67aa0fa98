WITH fields AS (
    SELECT * EXCLUDE item, unnest(map_entries(item::MAP(VARCHAR, JSON))) AS field
    FROM (
        SELECT source_id, run_at, previous_run_at, next_run_at, page_no,
            generate_subscripts(elements, 1) AS item_no, unnest(elements) AS item
        FROM {{page_answers}} JOIN {{accepted_runs}} USING (source_id, run_at)
    )
    WHERE json_type(item) = 'OBJECT'
),
paths AS (
    SELECT source_id, run_at, previous_run_at, next_run_at, path, count(DISTINCT (page_no, item_no)) AS records
    FROM (
        SELECT *, field.key AS path FROM fields
        UNION ALL
        SELECT *, field.key || '.' || unnest(json_keys(field.value)) FROM fields
    )
    GROUP BY ALL
)
SELECT p.source_id, p.run_at, p.path, 'added' AS change, p.records
FROM paths p ANTI JOIN paths o ON (o.source_id, o.run_at, o.path) = (p.source_id, p.previous_run_at, p.path)
WHERE p.previous_run_at IS NOT NULL
UNION ALL
SELECT p.source_id, p.next_run_at, p.path, 'removed', p.records
FROM paths p ANTI JOIN paths o ON (o.source_id, o.run_at, o.path) = (p.source_id, p.next_run_at, p.path)
WHERE p.next_run_at IS NOT NULL
