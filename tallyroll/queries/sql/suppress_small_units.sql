SELECT *,
    if(population = 0, 0, round_even(records / population * 100 * 10, 0) / 10) AS adoption_pct,
    if(records = 0, 0, round_even(records / sum(records) OVER (PARTITION BY source_id) * 100 * 10, 0) / 10)
        AS share_pct
FROM (
    SELECT source_id,
        if(records < 5, 'Outros (agrupados)', unit) AS unit,
        if(records < 5, 'Outro', unit_type) AS unit_type,
        count(*) AS cells, sum(population)::BIGINT AS population, sum(records)::BIGINT AS records
    FROM {{unit_adoption}}
    GROUP BY ALL
)
