WITH counted AS (SELECT * FROM {{run_facts}} WHERE next_run_at IS NULL), staff AS {{load_roster}}
SELECT source_id, unit, unit_type, run_at, population, records, adoption_pct, share_pct
FROM {{unit_table}} JOIN (SELECT DISTINCT source_id, run_at FROM counted) USING (source_id)
