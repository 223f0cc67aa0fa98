SELECT level_raw, level, count(*) AS records FROM {{facts}} GROUP BY ALL
