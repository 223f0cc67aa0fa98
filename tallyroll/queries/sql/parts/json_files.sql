-- The raw JSON files with their parsed `document` and the `elements` that are their records.
SELECT file_id, source_id, file_name, if(json_valid(content), content, NULL)::JSON AS document,
    list_concat(json_extract(document, '$[*]'), json_extract(document, '$.results[*]')) AS elements
FROM raw_files
WHERE ends_with(file_name, '.json')
