SELECT source_id, dimension, label, category, count(*) AS records,
    round_even(records / sum(records) OVER (PARTITION BY source_id, dimension) * 100 * 10, 0) / 10 AS share_pct,
    row_number() OVER (PARTITION BY source_id, dimension ORDER BY records DESC, label, category) AS position
FROM (
    SELECT source_id, unnest(['unit', 'job']) AS dimension, unnest([unit, job]) AS label,
        unnest([unit_type, job_class]) AS category
    FROM {{facts}}
)
GROUP BY source_id, dimension, label, category
