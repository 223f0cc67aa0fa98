WITH findings AS (
    SELECT release_id, 'files' AS kind, passed FROM {{check_required_files}}
    UNION ALL
    SELECT release_id, 'privacy', passed FROM {{check_personal_columns}}
    UNION ALL
    SELECT release_id, if(file_name LIKE '%.csv', 'totals', 'summary'), passed FROM {{check_totals}}
    UNION ALL
    SELECT release_id, 'rates', passed FROM {{check_rate_range}}
)
SELECT release_id, NOT list_contains(failed, 'files') AS files_ok,
    if(files_ok, NOT list_contains(failed, 'privacy'), NULL) AS privacy_ok,
    if(files_ok, NOT list_contains(failed, 'totals'), NULL) AS totals_ok,
    if(files_ok, NOT list_contains(failed, 'rates'), NULL) AS rates_ok,
    if(files_ok, NOT list_contains(failed, 'summary'), NULL) AS summary_ok,
    if(len(failed) = 0, 'APROVADO', 'REPROVADO') AS verdict
FROM (SELECT release_id, coalesce(list(kind) FILTER (NOT passed), []) AS failed FROM findings GROUP BY ALL)
