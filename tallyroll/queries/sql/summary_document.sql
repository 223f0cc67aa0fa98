WITH classes AS (
    SELECT source_id,
        map(
            list(job_class ORDER BY job_class),
            list(struct_pack(population, records, adoption_pct) ORDER BY job_class)
        ) AS class_adoption
    FROM {{class_adoption}}
    GROUP BY source_id
),
labels AS (
    SELECT source_id,
        map_from_entries(list((label, records) ORDER BY label) FILTER (dimension = 'level')) AS by_level,
        map_from_entries(list((label, records) ORDER BY label) FILTER (dimension = 'unit_type')) AS by_type,
        map_from_entries(list((label, records) ORDER BY label) FILTER (dimension = 'job_class')) AS by_class
    FROM {{value_distributions}}
    GROUP BY source_id
),
ranked_units AS (
    SELECT source_id,
        list(struct_pack(unit, unit_type, population, records, adoption_pct, share_pct) ORDER BY position)
            AS unit_rows
    FROM {{unit_adoption}}
    GROUP BY source_id
),
ranked_jobs AS (
    SELECT source_id,
        list(struct_pack(job, job_class, population, records, adoption_pct, share_pct) ORDER BY position)
            AS job_rows
    FROM {{job_adoption}}
    GROUP BY source_id
),
crosstabs AS (
    SELECT source_id, list(struct_pack(unit, counts) ORDER BY unit) AS crosstab_rows
    FROM (
        SELECT source_id, unit, map_from_entries(list((level, records) ORDER BY level)) AS counts
        FROM {{unit_level_crosstab}}
        GROUP BY source_id, unit
    )
    GROUP BY source_id
)
SELECT source_id,
    struct_pack(
        collected_at := '2025-09-30T02:00:00+00:00', generated_at := '2025-10-10T00:00:00+00:00',
        records := records, population := population, coverage_pct := coverage_pct, remaining := remaining,
        units := units, jobs := jobs, jobs_existing := jobs_existing
    ) AS meta,
    class_adoption,
    coalesce(by_level, map()) AS levels,
    coalesce(by_type, map()) AS unit_types,
    coalesce(by_class, map()) AS job_classes,
    unit_rows AS unit_ranking,
    coalesce(crosstab_rows, []) AS unit_levels,
    job_rows AS job_ranking,
    [struct_pack(records, population, coverage_pct, remaining, units, jobs)] AS overall
FROM {{coverage_totals}}
JOIN classes USING (source_id)
JOIN ranked_units USING (source_id)
JOIN ranked_jobs USING (source_id)
LEFT JOIN labels USING (source_id)
LEFT JOIN crosstabs USING (source_id)
