WITH unit_rows AS {{unit_adoption}},
choices AS (
    SELECT source_id, unit_filter, unnest(['', 'Reitoria', 'Capital', 'Interior']) AS type_filter
    FROM (SELECT source_id, unit AS unit_filter FROM unit_rows UNION SELECT source_id, '' FROM unit_rows)
),
cards AS (
    SELECT c.source_id, type_filter, unit_filter, coalesce(sum(u.records), 0)::BIGINT AS records,
        count(*) FILTER (u.records > 0) AS units
    FROM choices c
    LEFT JOIN unit_rows u
        ON u.source_id = c.source_id AND type_filter IN ('', unit_type) AND unit_filter IN ('', unit)
    GROUP BY ALL
)
SELECT cards.*, population, coverage_pct,
    replace(format('{:,}', cards.records), ',', '.') AS records_text,
    replace(format('{:,}', population), ',', '.') AS population_text,
    jobs || ' / ' || jobs_existing AS jobs_text
FROM cards JOIN {{coverage_totals}} USING (source_id)
