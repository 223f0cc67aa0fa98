SELECT release_id, file_name, column_no, column_name,
    coalesce(array_to_string(list_filter([
        'conclusao', 'cpf', 'descricao', 'documentos', 'e-mail', 'email', 'introducao', 'matricula', 'nome',
        'processo_anterior_id', 'requisitos', 'resumo', 'siape', 'texto'
    ], lambda term: contains(lower(column_name), term)), ','), '') AS terms,
    terms = '' AS passed,
    if(passed, 0, coalesce(filled, 0)) AS exposed
FROM {{csv_columns}}
LEFT JOIN (
    SELECT release_id, file_name, column_no, count(cell) AS filled FROM {{read_release_cells}} GROUP BY ALL
) USING (release_id, file_name, column_no)
