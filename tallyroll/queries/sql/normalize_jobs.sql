SELECT job_raw, job_class, title, job, count(*) AS records FROM {{facts}} GROUP BY ALL
