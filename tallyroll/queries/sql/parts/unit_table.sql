-- Unit adoption of the rows in `counted` against those in `staff`.
SELECT source_id, unit, unit_type,
    if(count(people) OVER (PARTITION BY source_id) > 0, coalesce(people, 0), NULL) AS population,
    coalesce(n, 0) AS records,
    if(population = 0, 0, round_even(records / population * 100 * 10, 0) / 10) AS adoption_pct,
    coalesce(round_even(records / sum(n) OVER (PARTITION BY source_id) * 100 * 10, 0) / 10, 0) AS share_pct,
    row_number() OVER (PARTITION BY source_id ORDER BY records DESC, unit) AS position
FROM (SELECT source_id, unit, unit_type, count(*) AS n FROM counted GROUP BY ALL)
FULL JOIN (SELECT source_id, unit, unit_type, count(*) AS people FROM staff GROUP BY ALL)
    USING (source_id, unit, unit_type)
