SELECT source_id, run_at, max(fetched_at) AS collected_at,
    strftime(make_timestamp(epoch_us(collected_at)), '%Y%m%d_%H%M%S') AS snapshot_name,
    arg_min(url, page_no) AS endpoint, count(*) AS pages, sum(records)::BIGINT AS records,
    next_run_at IS NULL AS is_latest
FROM {{page_answers}} JOIN {{accepted_runs}} USING (source_id, run_at)
GROUP BY source_id, run_at, next_run_at
