WITH early_pages AS (SELECT * FROM api_pages WHERE epoch_us(landed_at) < epoch_us(TIMESTAMP '2025-10-06 02:30:00')),
deployed AS (WITH api_pages AS (SELECT * FROM early_pages) SELECT * FROM {{shown_answers}}),
wanted AS {{shown_answers}}
SELECT source_id,
    CASE
        WHEN wanted.answers IS NULL THEN 'withdrawn'
        WHEN deployed.answers IS NULL THEN 'missing'
        WHEN deployed.answers = wanted.answers THEN 'current'
        ELSE 'stale'
    END AS state
FROM deployed FULL JOIN wanted USING (source_id)
