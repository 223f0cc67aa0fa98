WITH written AS (
    SELECT source_id, [anon_id, unit, unit_type, job, job_class, level, level_granted, status] AS cells,
        list_transform(
            cells, lambda cell: if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', cell)
        ) AS quoted
    FROM {{build_fact_table}}
),
files AS (
    SELECT source_id, count(*) AS records,
        count(*) FILTER (regexp_matches(array_to_string(cells, ''), '[\r\n]')) AS multiline_records,
        encode(
            'id_anonimo,campus,tipo_campus,cargo,classe_cargo,nivel_pretendido,nivel_reconhecido,status' || chr(10)
            || string_agg(array_to_string(quoted, ',') || chr(10), '' ORDER BY cells)
        ) AS content
    FROM written
    GROUP BY source_id
),
-- What CRC-32 makes of each byte value.
remainders AS (
    SELECT list_transform(
        range(256), lambda octet: list_reduce(range(8), lambda crc, step: xor(crc >> 1, (crc & 1) * 3988292384), octet)
    ) AS remainder
)
SELECT source_id, source_id || '/fato_anonimo.csv' AS path, records, multiline_records,
    octet_length(content) AS size_bytes,
    xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(content), '..'), lambda digits: ('0x' || digits)::BIGINT),
        lambda crc, octet: xor(crc >> 8, remainder[1 + (xor(crc, octet) & 255)]),
        4294967295
    )) AS crc32
FROM files, remainders
