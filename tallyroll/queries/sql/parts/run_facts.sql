-- The records of all accepted runs with their categories.
WITH raw_rows AS (SELECT * FROM {{consolidate_pages}} JOIN {{accepted_runs}} USING (source_id, run_at))
SELECT * FROM {{cleaned_rows}}
