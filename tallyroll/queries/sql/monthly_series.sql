SELECT source_id, year, month, count(*) AS submitted,
    count(*) FILTER (status IN ('Deferido', 'Indeferido')) AS concluded,
    count(*) FILTER (status = 'Deferido') AS approved,
    if(concluded = 0, 0, round_even(approved / concluded * 100 * 10, 0) / 10) AS approval_pct
FROM {{publish_dated_facts}}
WHERE month IS NOT NULL
GROUP BY source_id, year, month
