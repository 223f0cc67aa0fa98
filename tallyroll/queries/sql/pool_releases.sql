WITH counts AS (
    SELECT coalesce(texts['cargo'], '') AS job, coalesce(texts['classe_cargo'], '') AS job_class,
        coalesce(texts['nivel_pretendido'], '') AS level, count(*) AS records, count(DISTINCT release_id) AS releases
    FROM {{csv_rows}}
    WHERE file_name = 'fato_anonimo.csv'
        AND release_id IN (SELECT release_id FROM {{validate_releases}} WHERE verdict = 'APROVADO')
        AND release_id NOT IN (
            SELECT release_id FROM {{check_release_schema}} WHERE file_name = 'fato_anonimo.csv' AND NOT passed
        )
    GROUP BY ALL
)
SELECT *, round_even(records / (sum(records) OVER ())::DOUBLE * 100 * 10, 0) / 10 AS share_pct FROM counts
