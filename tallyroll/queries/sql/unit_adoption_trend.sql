WITH counts AS (SELECT source_id, run_at, unit, count(*) AS n FROM {{run_facts}} GROUP BY ALL),
headcount AS (SELECT source_id, unit, count(*) AS people FROM {{load_roster}} GROUP BY ALL)
SELECT source_id, run_at, unit, coalesce(n, 0) AS records,
    if(has_roster, coalesce(people, 0), NULL) AS population,
    if(population = 0, 0, round_even(records / population * 100 * 10, 0) / 10) AS adoption_pct,
    records - lag(records) OVER (PARTITION BY source_id, unit ORDER BY run_at) AS records_change
FROM (SELECT DISTINCT source_id, run_at FROM counts)
JOIN (SELECT source_id, unit FROM counts UNION SELECT source_id, unit FROM headcount) USING (source_id)
LEFT JOIN counts USING (source_id, run_at, unit)
LEFT JOIN headcount USING (source_id, unit)
LEFT JOIN (SELECT DISTINCT source_id, true AS has_roster FROM roster) USING (source_id)
