SELECT source_id, sum(size)::BIGINT AS records, count(*) AS group_count, min(size) AS smallest_group,
    count(*) FILTER (size = 1) AS unique_records,
    sum(if(size < 5, size, 0))::BIGINT AS at_risk,
    round_even(at_risk / records * 100 * 10, 0) / 10 AS at_risk_pct,
    sum(if(people = 1, size, 0))::BIGINT AS singled_out
FROM (SELECT source_id, unit, job, job_class, level, count(*) AS size FROM {{facts}} GROUP BY ALL)
LEFT JOIN (SELECT source_id, unit, job, job_class, count(*) AS people FROM {{load_roster}} GROUP BY ALL)
    USING (source_id, unit, job, job_class)
GROUP BY source_id
