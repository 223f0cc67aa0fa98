WITH small AS (
    SELECT release_id, file_name,
        coalesce(texts[if(file_name = 'agg_campus_mes.csv', 'campus', 'cargo')], '') AS label
    FROM {{csv_rows}}
    WHERE numbers['total_processos'] < 5
)
SELECT release_id, file_name, count(label) AS small_cells,
    count(*) FILTER (label NOT LIKE '%Outros%' AND label NOT ILIKE '%agrupados%') AS violations,
    violations = 0 AS passed
FROM {{check_required_files}} LEFT JOIN small USING (release_id, file_name)
WHERE file_name IN ('agg_campus_mes.csv', 'agg_cargo_nivel.csv')
GROUP BY release_id, file_name
