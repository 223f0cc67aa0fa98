SELECT source_id, coalesce(n, 0) AS records, coalesce(people, 1360) AS population,
    round_even(records / population * 100 * 10, 0) / 10 AS coverage_pct,
    greatest(population - records, 0) AS remaining,
    coalesce(units_reached, 0) AS units,
    coalesce(jobs_reached, 0) AS jobs,
    coalesce(jobs_staffed, jobs_reached) AS jobs_existing
FROM (
    SELECT source_id, count(*) AS n, count(DISTINCT unit) AS units_reached, count(DISTINCT job) AS jobs_reached
    FROM {{facts}}
    GROUP BY ALL
)
FULL JOIN (
    SELECT source_id, count(*) AS people, count(DISTINCT job) AS jobs_staffed FROM {{load_roster}} GROUP BY ALL
) USING (source_id)
