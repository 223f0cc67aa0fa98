WITH submissions AS (
    SELECT source_id, application_id, make_timestamp(min(epoch_us(happened_at)))::DATE AS submitted_on
    FROM case_events
    WHERE status = 'Submetido'
    GROUP BY ALL
),
raw_rows AS (
    SELECT source_id, application_id, status AS outcome,
        make_timestamp(epoch_us(happened_at))::DATE AS decided_on,
        '' AS unit_raw, '' AS job_raw, nivel_reconhecido AS level_raw
    FROM case_events
    WHERE status IN ('Deferido', 'Indeferido') AND happened_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id, application_id ORDER BY happened_at DESC, event_id DESC) = 1
)
SELECT source_id, application_id, submitted_on, decided_on, coalesce(outcome, 'Pendente') AS status,
    if(outcome = 'Deferido' AND level_raw != '', level, NULL) AS level_granted,
    if(decided_on >= submitted_on, decided_on - submitted_on, NULL)::INT AS days
FROM (SELECT DISTINCT source_id, application_id FROM case_events)
LEFT JOIN submissions USING (source_id, application_id)
LEFT JOIN {{cleaned_rows}} USING (source_id, application_id)
