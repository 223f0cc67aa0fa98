SELECT source_id, job, job_class,
    if(count(people) OVER (PARTITION BY source_id) > 0, coalesce(people, 0), NULL) AS population,
    coalesce(n, 0) AS records,
    if(population = 0, 0, round_even(records / population * 100 * 10, 0) / 10) AS adoption_pct,
    coalesce(round_even(records / sum(n) OVER (PARTITION BY source_id) * 100 * 10, 0) / 10, 0) AS share_pct,
    row_number() OVER (PARTITION BY source_id ORDER BY records DESC, job, job_class) AS position
FROM (SELECT source_id, job, job_class, count(*) AS n FROM {{facts}} GROUP BY ALL)
FULL JOIN (SELECT source_id, job, job_class, count(*) AS people FROM {{load_roster}} GROUP BY ALL)
    USING (source_id, job, job_class)
