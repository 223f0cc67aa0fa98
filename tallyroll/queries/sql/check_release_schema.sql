WITH layouts(file_name, names) AS (
    VALUES
        ('fato_anonimo.csv', [
            'id_anonimo', 'campus', 'tipo_campus', 'cargo', 'classe_cargo', 'nivel_pretendido',
            'nivel_reconhecido', 'status'
        ]),
        ('agg_campus_mes.csv', [
            'campus', 'tipo_campus', 'total_ativos', 'total_processos', 'taxa_adesao_pct', 'participacao_pct'
        ]),
        ('agg_cargo_nivel.csv', [
            'cargo', 'classe_cargo', 'nivel_pretendido', 'nivel_reconhecido', 'total_processos'
        ]),
        ('agg_institucional_mes.csv', ['total_processos'])
),
expected AS (
    SELECT release_id, file_name, unnest(names) AS column_name
    FROM {{check_required_files}} JOIN layouts USING (file_name)
)
SELECT release_id, file_name, column_name, found IS NOT NULL AS present,
    count(texts[column_name]) FILTER (
        CASE
            WHEN column_name = 'id_anonimo' THEN NOT regexp_full_match(texts[column_name], '[0-9a-f]{16}')
            WHEN column_name LIKE 'total%' THEN integers[column_name] IS NULL
            WHEN column_name LIKE '%pct' THEN numbers[column_name] IS NULL
        END
    ) AS bad_values,
    present AND bad_values = 0 AS passed
FROM expected
LEFT JOIN (SELECT DISTINCT release_id, file_name, column_name, true AS found FROM {{csv_columns}})
    USING (release_id, file_name, column_name)
LEFT JOIN {{csv_rows}} USING (release_id, file_name)
GROUP BY release_id, file_name, column_name, found
