WITH published AS (
    SELECT source_id, unnest(['unit', 'job', 'level']) AS field, unnest([unit, job, level]) AS value,
        lower(regexp_replace(identificacao.nome, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name,
        lower(regexp_replace(identificacao.siape, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS number
    FROM {{facts}}
)
SELECT source_id, field, kind, count(*) AS records
FROM (
    SELECT source_id, field, unnest(['name', 'staff_number', 'email']) AS kind,
        unnest([
            name != '' AND contains(lower(value), name),
            number != '' AND contains(lower(value), number),
            regexp_matches(value, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9]+')
        ]) AS leaks
    FROM published
)
WHERE leaks
GROUP BY ALL
