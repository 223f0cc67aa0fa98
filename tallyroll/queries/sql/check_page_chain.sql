WITH RECURSIVE known AS (
    SELECT source_id, run_at, page_no, shape, records, link, coalesce(url, tried_url) AS url
    FROM {{page_answers}}
    JOIN (SELECT source_id, run_at, page_no, arg_min(url, fetch_id) AS tried_url FROM api_pages GROUP BY ALL)
        USING (source_id, run_at, page_no)
),
linked AS (
    SELECT * FROM known
    LEFT JOIN (SELECT source_id, run_at, url AS link, min(page_no) AS target FROM known GROUP BY 1, 2, 3)
        USING (source_id, run_at, link)
),
walked AS (
    SELECT *, [page_no] AS seen FROM linked WHERE page_no = 1
    UNION ALL
    SELECT linked.*, list_append(seen, linked.page_no)
    FROM walked JOIN linked USING (source_id, run_at)
    WHERE linked.page_no = walked.target AND NOT list_contains(seen, linked.page_no)
),
ends AS (
    SELECT *, sum(records) OVER (PARTITION BY source_id, run_at) AS total
    FROM walked
    QUALIFY len(seen) = count(*) OVER (PARTITION BY source_id, run_at)
)
SELECT source_id, run_at, pages, coalesce(len(seen), 0) AS reached, coalesce(total, 0)::BIGINT AS received,
    page_no AS last_page_no,
    CASE
        WHEN page_no IS NULL THEN 'no_start'
        WHEN shape IN ('failed', 'unreadable') THEN 'failed'
        WHEN link IS NOT NULL AND target IS NULL THEN 'lost_page'
        WHEN link IS NOT NULL THEN 'loop'
        WHEN reached < pages THEN 'unlinked'
        ELSE 'complete'
    END AS verdict,
    if(verdict = 'lost_page', link, NULL) AS missing_url
FROM (SELECT source_id, run_at, count(*) AS pages FROM known GROUP BY ALL)
LEFT JOIN ends USING (source_id, run_at)
