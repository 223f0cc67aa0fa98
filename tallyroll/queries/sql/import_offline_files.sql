SELECT file_id, source_id, document IS NOT NULL AS archived,
    if(archived, len(elements), NULL) AS records,
    if(archived, 'local_file:' || file_name, NULL) AS endpoint,
    if(archived, 1::BIGINT, NULL) AS pages
FROM {{json_files}}
