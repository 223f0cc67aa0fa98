SELECT source_id, unit, records, unit || ' (' || records || ')' AS label,
    row_number() OVER (PARTITION BY source_id ORDER BY records DESC, unit) AS position
FROM {{unit_adoption}}
WHERE unit != ''
