-- By Gale's theorem, the totals can be met unless some set of levels needs more than the jobs have room for in it.
-- So each set bounds each cell by its slack, and the tightest of these bounds are attained.
WITH counts AS (SELECT source_id, job, job_class, level, count(*) AS records FROM {{facts}} GROUP BY ALL),
levels AS (
    SELECT *, 1::BIGINT << (row_number() OVER (PARTITION BY source_id ORDER BY level) - 1) AS flag
    FROM (SELECT DISTINCT source_id, level FROM counts)
),
hidden AS (
    SELECT source_id, job, job_class, level, flag, coalesce(records, 0) AS records
    FROM (SELECT DISTINCT source_id, job, job_class FROM counts)
    JOIN levels USING (source_id)
    LEFT JOIN counts USING (source_id, job, job_class, level)
    WHERE coalesce(records, 0) < 5
),
jobs_in_sets AS (
    SELECT source_id, job, job_class, chosen, sum(records) AS total,
        sum(if(flag & chosen > 0, records, 0)) AS needed, sum(if(flag & chosen > 0, 4, 0)) AS room
    FROM hidden
    JOIN (SELECT source_id, unnest(range(2 * max(flag))) AS chosen FROM levels GROUP BY source_id) USING (source_id)
    GROUP BY ALL
),
duties AS (
    SELECT *, least(total, room) - sum(least(total, room) - needed) OVER (PARTITION BY source_id, chosen) AS duty
    FROM jobs_in_sets
)
SELECT source_id, job, job_class, level, records,
    greatest(0, max(duty - room + 4) FILTER (flag & chosen > 0))::BIGINT AS lowest,
    least(4, min(total - duty) FILTER (flag & chosen = 0))::BIGINT AS highest,
    lowest = highest AS disclosed
FROM hidden JOIN duties USING (source_id, job, job_class)
GROUP BY source_id, job, job_class, level, records
