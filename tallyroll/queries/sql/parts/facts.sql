-- Every application with all its fields and its categories.
WITH raw_rows AS (
    SELECT *, identificacao.lotacao AS unit_raw, identificacao.cargo AS job_raw,
        requerimento.nivel_rsc_pretendido AS level_raw,
        sha256('s:' || coalesce(id::VARCHAR, ''))[1:16] AS anon_id
    FROM applications
)
SELECT * FROM {{cleaned_rows}}
