SELECT * EXCLUDE failed,
    CASE
        WHEN failed THEN 'failed'
        WHEN declared != received THEN 'incomplete'
        WHEN received = 0 THEN 'empty'
        ELSE 'accepted'
    END AS verdict
FROM (
    SELECT source_id, run_at, count(*) AS pages, sum(records)::BIGINT AS received,
        arg_min(declared, page_no) AS declared, bool_or(shape IN ('failed', 'unreadable')) AS failed
    FROM {{page_answers}}
    GROUP BY ALL
)
