-- The records of each source's newest accepted run with their categories.
SELECT * FROM {{run_facts}} WHERE next_run_at IS NULL
