SELECT source_id, job_class, coalesce(people, 0) AS population, coalesce(n, 0) AS records,
    if(population = 0, 0, round_even(records / population * 100 * 10, 0) / 10) AS adoption_pct
FROM (
    SELECT source_id, unnest(['Classe C', 'Classe D', 'Classe E']) AS job_class
    FROM (SELECT source_id FROM applications UNION SELECT source_id FROM roster)
)
LEFT JOIN (SELECT source_id, job_class, count(*) AS n FROM {{facts}} GROUP BY ALL) USING (source_id, job_class)
LEFT JOIN (SELECT source_id, job_class, count(*) AS people FROM {{load_roster}} GROUP BY ALL)
    USING (source_id, job_class)
