SELECT source_id, type_filter,
    row_number() OVER (PARTITION BY source_id, type_filter ORDER BY records DESC, unit) AS position,
    unit, records, population, adoption_pct,
    1 + (position >= 2)::INT + (position >= 4)::INT + (position >= 8)::INT + (position >= 12)::INT AS tier
FROM {{charted_units}}
QUALIFY position <= 15 AND (records > 0 OR max(records) OVER (PARTITION BY source_id, type_filter) = 0)
