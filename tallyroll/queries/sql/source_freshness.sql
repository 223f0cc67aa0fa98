WITH judged AS (
    SELECT source_id, run_at, verdict = 'accepted' AS good,
        row_number() OVER (PARTITION BY source_id ORDER BY run_at)
            - row_number() OVER (PARTITION BY source_id, good ORDER BY run_at) AS streak,
        max(run_at) FILTER (good) OVER (PARTITION BY source_id) AS last_accepted_at,
        max(run_at) OVER () AS newest
    FROM {{check_completeness}}
)
SELECT source_id, count(*) AS runs, count(*) FILTER (good) AS accepted, failed_fetches, last_accepted_at,
    count(*) FILTER (last_accepted_at IS NULL OR run_at > last_accepted_at) AS rejected_since,
    max(if(good, 0, streak_length)) AS longest_rejected,
    (make_timestamp(epoch_us(newest))::DATE - make_timestamp(epoch_us(last_accepted_at))::DATE)::INT AS age_days,
    coalesce(age_days > 0, true) AS stale
FROM (SELECT *, count(*) OVER (PARTITION BY source_id, good, streak) AS streak_length FROM judged)
JOIN (
    SELECT source_id, count(DISTINCT fetch_id) FILTER (http_status IS DISTINCT FROM 200) AS failed_fetches
    FROM api_pages
    GROUP BY source_id
) USING (source_id)
GROUP BY source_id, failed_fetches, last_accepted_at, newest
