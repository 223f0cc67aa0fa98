SELECT release_id, row_no, label AS unit,
    coalesce(
        listed,
        category,
        CASE
            WHEN label = 'RE' THEN 'Reitoria'
            WHEN label IN ('CNAT', 'ZN', 'ZL', 'CH', 'CAL', 'CTM') THEN 'Capital'
            ELSE 'Interior'
        END
    ) AS unit_type,
    CASE WHEN listed IS NOT NULL THEN 'lookup' WHEN category IS NOT NULL THEN 'own' ELSE 'derived' END
        AS resolved_by
FROM {{read_published_rankings}}
LEFT JOIN (
    SELECT release_id, texts['campus'] AS label, arg_max_null(texts['tipo_campus'], row_no) AS listed
    FROM {{csv_rows}}
    WHERE file_name = 'agg_campus_mes.csv'
    GROUP BY ALL
) USING (release_id, label)
WHERE ranking = 'unit'
