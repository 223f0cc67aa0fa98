SELECT source_id, dimension, label, count(*) AS records,
    round_even(records / sum(records) OVER (PARTITION BY source_id, dimension) * 100 * 10, 0) / 10 AS share_pct,
    row_number() OVER (PARTITION BY source_id, dimension ORDER BY records DESC, label) AS position
FROM (
    SELECT source_id, unnest(['level', 'unit_type', 'job_class']) AS dimension,
        unnest([level, unit_type, job_class]) AS label
    FROM {{facts}}
)
GROUP BY source_id, dimension, label
