WITH complete AS (SELECT release_id FROM {{validate_releases}} WHERE files_ok),
content AS (
    SELECT release_id, 'privacy' AS "check", file_name, passed FROM {{check_personal_columns}}
    UNION ALL
    SELECT release_id, if(file_name LIKE '%.csv', 'totals', 'summary'), file_name, passed FROM {{check_totals}}
    UNION ALL
    SELECT release_id, 'rates', file_name, passed FROM {{check_rate_range}}
    UNION ALL
    SELECT release_id, 'schema', file_name, passed FROM {{check_release_schema}} WHERE file_name = 'fato_anonimo.csv'
)
SELECT release_id, "check", file_name, count(*) AS failures
FROM (
    SELECT * FROM content SEMI JOIN complete USING (release_id)
    UNION ALL
    SELECT release_id, 'files', file_name, passed FROM {{check_required_files}}
)
WHERE NOT passed
GROUP BY ALL
