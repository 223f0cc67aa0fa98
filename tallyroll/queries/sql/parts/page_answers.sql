-- One row per page, with its answer's columns, if it has one, and the `elements` of its body.
WITH answers AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document
    FROM api_pages
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY source_id, run_at, page_no ORDER BY fetched_at, fetch_id) = 1
)
SELECT source_id, run_at, page_no, attempts, fetch_id, fetched_at, url,
    CASE
        WHEN fetch_id IS NULL THEN 'failed'
        WHEN json_type(document) = 'OBJECT' THEN 'object'
        WHEN json_type(document) = 'ARRAY' THEN 'list'
        ELSE 'unreadable'
    END AS shape,
    list_concat(json_extract(document, '$[*]'), json_extract(document, '$.results[*]')) AS elements,
    coalesce(len(elements), 0) AS records,
    if(json_type(document, '$.next') = 'VARCHAR', nullif(document ->> 'next', ''), NULL) AS link,
    if(json_type(document, '$.count') LIKE '%BIGINT', try_cast(document ->> 'count' AS BIGINT), NULL) AS declared
FROM (SELECT source_id, run_at, page_no, count(DISTINCT fetch_id) AS attempts FROM api_pages GROUP BY ALL)
LEFT JOIN answers USING (source_id, run_at, page_no)
