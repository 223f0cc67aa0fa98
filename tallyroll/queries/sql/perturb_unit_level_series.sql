WITH keyed AS (
    SELECT *, ('0x' || sha256(concat_ws(':', 's', 'record', source_id, record_id))[1:7])::BIGINT AS record_key
    FROM {{run_facts}}
),
figures AS (
    SELECT source_id, run_at, unit, level, count(*) AS n,
        ('0x' || sha256('s:cell:' || sum(record_key))[1:12])::BIGINT AS draw
    FROM keyed
    GROUP BY source_id, run_at, CUBE (unit, level)
)
SELECT source_id, run_at, unit, level, greatest(moved, 5) AS records
FROM (SELECT *, n + if(n = 1, draw // 5 % 3 - 1, draw // 5 % 5 - 2) AS moved FROM figures)
WHERE draw % 5 < moved
