WITH submissions AS (
    SELECT source_id, application_id, min(happened_at) AS submitted_at,
        submitted_at + INTERVAL 2160 HOUR AS due_at
    FROM case_events
    WHERE status = 'Submetido'
    GROUP BY source_id, application_id
)
SELECT source_id, application_id, submitted_at, due_at,
    min(happened_at) FILTER (happened_at > due_at) AS decided_at
FROM submissions
LEFT JOIN (FROM case_events WHERE status IN ('Deferido', 'Indeferido')) USING (source_id, application_id)
WHERE due_at < (SELECT max(happened_at) FROM case_events)
GROUP BY source_id, application_id, submitted_at, due_at
HAVING count(*) FILTER (happened_at BETWEEN submitted_at AND due_at) = 0
