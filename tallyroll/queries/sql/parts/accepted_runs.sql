-- The accepted runs, numbered within their source.
SELECT source_id, run_at, (row_number() OVER series)::INT AS version,
    lag(run_at) OVER series AS previous_run_at, lead(run_at) OVER series AS next_run_at
FROM {{check_completeness}}
WHERE verdict = 'accepted'
WINDOW series AS (PARTITION BY source_id ORDER BY run_at)
