WITH s0 AS (
    SELECT source_id, unit, unit_type, job, job_class, level,
        if(count(*) OVER (PARTITION BY source_id, unit, job, job_class, level) >= 5, 0, NULL) AS stage
    FROM {{facts}}
),
s1 AS (
    SELECT * REPLACE (coalesce(stage, if(count(*) OVER alike >= 5, 1, NULL)) AS stage)
    FROM s0 WINDOW alike AS (PARTITION BY source_id, stage, unit, job_class, level)
),
s2 AS (
    SELECT * REPLACE (coalesce(stage, if(count(*) OVER alike >= 5, 2, NULL)) AS stage)
    FROM s1 WINDOW alike AS (PARTITION BY source_id, stage, unit_type, job_class, level)
),
s3 AS (
    SELECT * REPLACE (coalesce(stage, if(count(*) OVER alike >= 5, 3, NULL)) AS stage)
    FROM s2 WINDOW alike AS (PARTITION BY source_id, stage, unit_type, job_class)
),
s4 AS (
    SELECT * REPLACE (coalesce(stage, if(count(*) OVER alike >= 5, 4, 5)) AS stage)
    FROM s3 WINDOW alike AS (PARTITION BY source_id, stage, unit_type)
)
SELECT source_id, stage,
    if(stage >= 2, '*', unit) AS unit,
    if(stage >= 5, '*', unit_type) AS unit_type,
    if(stage >= 1, '*', job) AS job,
    if(stage >= 4, '*', job_class) AS job_class,
    if(stage >= 3, '*', level) AS level,
    count(*) AS records
FROM s4
GROUP BY ALL
