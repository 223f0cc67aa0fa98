SELECT source_id, len(sorted) AS cases,
    sorted[(cases * 50 + 99) // 100] AS p50,
    sorted[(cases * 90 + 99) // 100] AS p90,
    sorted[(cases * 99 + 99) // 100] AS p99
FROM (
    SELECT source_id, list_sort(list(days)) AS sorted
    FROM {{processing_days}}
    WHERE days IS NOT NULL
    GROUP BY ROLLUP (source_id)
)
WHERE sorted IS NOT NULL
