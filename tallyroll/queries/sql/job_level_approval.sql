SELECT source_id, job, job_class, level, count(*) AS records,
    count(*) FILTER (status = 'Deferido') AS approved,
    round_even(approved / records * 100 * 10, 0) / 10 AS approval_pct,
    count(*) FILTER (status = 'Deferido' AND level_granted != level) AS granted_other
FROM {{publish_dated_facts}}
GROUP BY source_id, job, job_class, level
