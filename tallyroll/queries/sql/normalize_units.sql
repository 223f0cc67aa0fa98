SELECT unit_raw, unit, unit_type, count(*) AS records FROM {{facts}} GROUP BY ALL
