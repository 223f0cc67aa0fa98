WITH items AS (
    SELECT source_id, run_at,
        row_number() OVER (PARTITION BY source_id, run_at ORDER BY page_no, item_no) AS position,
        page_no, item
    FROM (
        SELECT source_id, run_at, page_no, unnest(elements) AS item, generate_subscripts(elements, 1) AS item_no
        FROM {{page_answers}}
    )
)
SELECT * FROM {{allowed_fields}}
