WITH people AS (
    SELECT source_id, unit
    FROM {{facts}}
    QUALIFY coalesce(identificacao.siape, '') = ''
        OR row_number() OVER (PARTITION BY source_id, identificacao.siape ORDER BY id DESC NULLS LAST, unit) = 1
)
SELECT source_id, unit, records, population, coalesce(n, 0) AS applicants,
    if(population = 0, 0, round_even(applicants / population * 100 * 10, 0) / 10) AS applicant_pct
FROM {{unit_adoption}}
LEFT JOIN (SELECT source_id, unit, count(*) AS n FROM people GROUP BY ALL) USING (source_id, unit)
