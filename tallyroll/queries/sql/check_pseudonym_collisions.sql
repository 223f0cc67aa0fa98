WITH named AS (
    SELECT source_id, id, width, sha256('s:' || id)[1:width] AS pseudonym,
        count(id) OVER (PARTITION BY source_id, width, pseudonym) AS holders
    FROM (SELECT DISTINCT source_id, id, unnest([4, 8, 16]) AS width FROM applications)
)
SELECT source_id, width, count(id) AS ids, count(DISTINCT pseudonym) AS pseudonyms,
    count(*) FILTER (holders > 1) AS colliding_ids
FROM named
GROUP BY ALL
