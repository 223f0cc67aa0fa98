WITH facts AS MATERIALIZED (
    SELECT source_id, unit, unit_type, job, job_class, level, strict_level FROM {{current_facts}}
),
staff AS MATERIALIZED (SELECT * FROM {{load_roster}} WHERE source_id IN (SELECT source_id FROM facts)),
-- A roster gives every unit of its source a population, which was unknown before.
units AS (
    SELECT source_id, unit, unit_type, count(*) FILTER (is_fact) AS records, count(*) FILTER (NOT is_fact) AS population
    FROM (
        SELECT source_id, unit, unit_type, true AS is_fact FROM facts WHERE source_id IN (SELECT source_id FROM staff)
        UNION ALL
        SELECT source_id, unit, unit_type, false FROM staff
    )
    GROUP BY ALL
),
job_levels AS (
    SELECT source_id, job, job_class, level, count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new
    FROM (
        SELECT source_id, job, job_class, unnest([level, strict_level]) AS level, unnest([true, false]) AS is_old
        FROM facts
    )
    GROUP BY ALL
)
SELECT 'roster' AS cause, source_id, 'units' AS dataset, unit AS label, unit_type AS category, '' AS level,
    if(records = 0, 'added', 'changed') AS change, nullif(records, 0) AS old_records, NULL::BIGINT AS old_population,
    records AS new_records, population AS new_population
FROM units
UNION ALL
SELECT 'roster', source_id, 'overall', '', '', '', 'changed', sum(records)::BIGINT, 1360, sum(records)::BIGINT,
    sum(population)::BIGINT
FROM units GROUP BY source_id HAVING sum(population) != 1360
UNION ALL
SELECT 'rules', source_id, 'job_levels', job, job_class, level,
    CASE WHEN old = 0 THEN 'added' WHEN new = 0 THEN 'removed' ELSE 'changed' END,
    nullif(old, 0), NULL, nullif(new, 0), NULL
FROM job_levels WHERE old != new
