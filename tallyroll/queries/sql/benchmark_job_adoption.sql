SELECT source_id, job, job_class, adoption_pct,
    count(*) OVER same_job AS peers,
    rank() OVER (same_job ORDER BY adoption_pct DESC) AS peer_rank,
    round_even(sum(records) OVER same_job / sum(population) OVER same_job * 100 * 10, 0) / 10 AS peer_adoption_pct
FROM {{job_adoption}}
WHERE population >= 5
WINDOW same_job AS (PARTITION BY job, job_class)
