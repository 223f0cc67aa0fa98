-- The rows of `items` with the allowed fields in place of their JSON `item`.
SELECT * EXCLUDE item,
    if(json_type(item, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), item ->> '$.id', NULL) AS record_id,
    if(json_type(item, '$.identificacao.lotacao') = 'VARCHAR', item ->> '$.identificacao.lotacao', NULL)
        AS unit_raw,
    if(json_type(item, '$.identificacao.cargo') = 'VARCHAR', item ->> '$.identificacao.cargo', NULL) AS job_raw,
    if(
        json_type(item, '$.requerimento.nivel_rsc_pretendido') = 'VARCHAR',
        item ->> '$.requerimento.nivel_rsc_pretendido',
        NULL
    ) AS level_raw
FROM items
