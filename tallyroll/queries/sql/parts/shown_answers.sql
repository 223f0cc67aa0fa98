-- The fetches from which each source's current release is made.
SELECT source_id, list(fetch_id ORDER BY page_no) AS answers
FROM {{page_answers}} JOIN {{accepted_runs}} USING (source_id, run_at)
WHERE next_run_at IS NULL
GROUP BY source_id
