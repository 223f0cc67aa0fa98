SELECT source_id, unit, unit_type, year, month, count(*) AS records,
    count(*) FILTER (status = 'Deferido') AS approved,
    round_even(approved / records * 100 * 10, 0) / 10 AS approval_pct,
    avg(days) AS mean_days
FROM {{publish_dated_facts}}
WHERE month IS NOT NULL
GROUP BY source_id, unit, unit_type, year, month
