WITH counts AS {{job_level_counts}}
SELECT source_id, job, job_class, level, false AS grouped, 1::BIGINT AS cells, records
FROM counts
WHERE records >= 5
UNION ALL
SELECT source_id, 'Outros (agrupados)', 'Outros (agrupados)', 'Outros (agrupados)', true, count(*),
    sum(records)::BIGINT
FROM counts
WHERE records < 5
GROUP BY source_id
