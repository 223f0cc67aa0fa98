WITH items AS (
    SELECT file_id, generate_subscripts(elements, 1) AS position, source_id,
        coalesce(
            if(regexp_full_match(stated, '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)'), try_cast(stated AS TIMESTAMPTZ), NULL),
            TIMESTAMPTZ '2025-10-10 00:00:00+00'
        ) AS collected_at,
        unnest(elements) AS item
    FROM (SELECT *, document ->> '$.metadata.collected_at' AS stated FROM {{json_files}})
)
SELECT * FROM {{allowed_fields}}
