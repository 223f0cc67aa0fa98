WITH archived AS (
    SELECT file_id, parsed.source_id, parsed.file_name, modified_at, len(elements) AS records, strlen(content) AS bytes
    FROM (SELECT * FROM {{json_files}}) AS parsed JOIN raw_files USING (file_id)
    WHERE document IS NOT NULL
)
SELECT file_id, source_id, file_name, records,
    CASE WHEN EXISTS (
        SELECT 1 FROM archived AS later
        WHERE later.source_id = file.source_id AND later.records > 0
            AND (later.modified_at, later.file_name, later.file_id) > (file.modified_at, file.file_name, file.file_id)
    ) THEN 0 ELSE bytes END AS readable_bytes
FROM archived AS file
