SELECT source_id, label AS level, records, share_pct, format('{} ({:.1f}%)', label, share_pct) AS caption
FROM {{value_distributions}}
WHERE dimension = 'level' AND position = 1
