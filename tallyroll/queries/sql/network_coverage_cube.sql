SELECT source_id, unit_type, job_class,
    count(*) FILTER (is_staff) AS population,
    count(*) FILTER (NOT is_staff) AS records,
    if(population = 0, 0, round_even(records / population * 100 * 10, 0) / 10) AS adoption_pct
FROM (
    SELECT source_id, unit_type, job_class, false AS is_staff FROM {{facts}}
    UNION ALL
    SELECT source_id, unit_type, job_class, true FROM {{load_roster}}
)
WHERE source_id IN (SELECT source_id FROM roster)
GROUP BY CUBE (source_id, unit_type, job_class)
HAVING count(*) > 0
