SELECT source_id, unit,
    count(*) FILTER (level = 'RSC-I') AS level_i,
    count(*) FILTER (level = 'RSC-II') AS level_ii,
    count(*) FILTER (level = 'RSC-III') AS level_iii,
    count(*) FILTER (level = 'RSC-IV') AS level_iv,
    count(*) FILTER (level = 'RSC-V') AS level_v,
    count(*) FILTER (level = 'RSC-VI') AS level_vi,
    count(*) - (level_i + level_ii + level_iii + level_iv + level_v + level_vi) AS level_other
FROM {{facts}}
GROUP BY source_id, unit
