SELECT release_id, row_no, unit,
    CASE
        WHEN bare = '' THEN 0
        WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(bare AS DOUBLE)
    END AS rate,
    row_number() OVER (PARTITION BY release_id ORDER BY rate DESC NULLS LAST, row_no) AS position
FROM (
    SELECT release_id, row_no, texts['campus'] AS unit,
        regexp_replace(texts['taxa_adesao_pct'], '%', '')
            .regexp_replace(',', '.')
            .regexp_replace('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare
    FROM {{csv_rows}}
    WHERE file_name = 'agg_campus_mes.csv'
)
