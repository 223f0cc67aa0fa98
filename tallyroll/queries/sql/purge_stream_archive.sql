WITH landed AS (
    SELECT source_id, run_at, count(*) AS fetches, coalesce(sum(strlen(body)), 0) AS body_bytes
    FROM (SELECT DISTINCT * FROM api_pages)
    GROUP BY ALL
)
SELECT source_id, run_at, verdict, received, fetches,
    if(
        run_at < max(run_at) FILTER (verdict = 'accepted') OVER (PARTITION BY source_id), 0, body_bytes
    )::BIGINT AS readable_bytes
FROM {{check_completeness}} JOIN landed USING (source_id, run_at)
