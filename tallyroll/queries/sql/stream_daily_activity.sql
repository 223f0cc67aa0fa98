SELECT source_id, make_timestamp(epoch_us(happened_at))::DATE AS day,
    count(*) FILTER (on_time AND status = 'Submetido') AS submitted,
    count(*) FILTER (on_time AND status = 'Deferido') AS approved,
    count(*) FILTER (on_time AND status = 'Indeferido') AS denied,
    count(*) FILTER (NOT on_time) AS late
FROM (SELECT DISTINCT *, recorded_at <= happened_at + INTERVAL 168 HOUR AS on_time FROM case_events)
WHERE happened_at IS NOT NULL
GROUP BY ALL
