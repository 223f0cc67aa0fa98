WITH sightings AS {{first_sightings}},
pairs AS (
    SELECT source_id, run_at, this, that
    FROM (SELECT source_id, run_at, record_id, [unit, job, job_class, level] AS this FROM sightings)
    FULL JOIN (
        SELECT source_id, next_run_at AS run_at, record_id, [unit, job, job_class, level] AS that FROM sightings
    ) USING (source_id, run_at, record_id)
)
SELECT source_id, run_at, previous_run_at,
    count(this) FILTER (that IS NULL) AS added,
    count(that) FILTER (this IS NULL) AS removed,
    count(*) FILTER (this != that) AS changed,
    count(*) FILTER (this = that) AS unchanged
FROM {{accepted_runs}} LEFT JOIN pairs USING (source_id, run_at)
WHERE previous_run_at IS NOT NULL
GROUP BY ALL
