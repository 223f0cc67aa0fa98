WITH raw_rows AS {{read_snapshot_files}},
figures AS (
    SELECT file_id, count(*) AS fact_rows, list(DISTINCT unit) AS reached,
        count(DISTINCT (job, job_class, level)) AS job_level_rows
    FROM {{cleaned_rows}}
    GROUP BY file_id
),
headcount AS (
    SELECT source_id, count(*) AS people, list(DISTINCT unit) AS staffed FROM {{load_roster}} GROUP BY ALL
)
SELECT source_id, file_name,
    CASE
        WHEN file_name IS NULL THEN 'no_input'
        WHEN kind IS NULL OR kind NOT IN ('OBJECT', 'ARRAY') THEN 'invalid'
        WHEN fact_rows IS NULL THEN 'empty'
        ELSE 'processed'
    END AS status,
    fact_rows,
    if(status = 'processed', list_unique(list_concat(reached, staffed))::BIGINT, NULL) AS unit_rows,
    job_level_rows,
    if(status = 'processed', coalesce(people, 1360), NULL) AS population,
    round_even(fact_rows / population * 100 * 10, 0) / 10 AS coverage_pct
FROM {{pick_latest_file}}
LEFT JOIN (SELECT file_id, json_type(document) AS kind FROM {{json_files}}) USING (file_id)
LEFT JOIN figures USING (file_id)
LEFT JOIN headcount USING (source_id)
