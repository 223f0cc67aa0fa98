WITH RECURSIVE nodes AS (
    SELECT source_id, id, min(processo_anterior_id) AS link FROM applications WHERE id IS NOT NULL GROUP BY ALL
),
reached AS (
    SELECT n.source_id, n.id, n.id AS root_id, 0::BIGINT AS depth,
        if(n.link IS NULL, 'complete', 'dangling') AS ending
    FROM nodes n ANTI JOIN nodes earlier ON earlier.source_id = n.source_id AND earlier.id = n.link
    UNION ALL
    SELECT n.source_id, n.id, root_id, depth + 1, ending
    FROM nodes n JOIN reached r ON r.source_id = n.source_id AND r.id = n.link
)
SELECT source_id, id, root_id, depth, coalesce(ending, 'loop') AS state
FROM nodes LEFT JOIN reached USING (source_id, id)
