WITH stated AS (
    SELECT release_id,
        list_transform(
            json_extract(document, ['$.meta.coletado_em', '$.meta.gerado_em', '$.meta.mensagem_sincronizacao']),
            lambda value: if(json_type(value) = 'VARCHAR', nullif(value ->> '$', ''), NULL)
        ) AS texts,
        coalesce(texts[1], texts[2]) AS time,
        coalesce((document ->> '$.meta.status_sincronizacao') = 'aviso', false)
            OR coalesce((document -> '$.meta.erro_sincronizacao')::VARCHAR, 'null')
                NOT IN ('null', 'false', '0', '0.0', '""') AS warning
    FROM {{summaries}}
)
SELECT release_id,
    if(
        regexp_full_match(time, '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)'),
        strftime(timezone('America/Fortaleza', try_cast(time AS TIMESTAMPTZ)), '%d/%m/%Y, %H:%M'),
        NULL
    ) AS shown_at,
    warning,
    if(warning, texts[3], NULL) AS message
FROM stated
