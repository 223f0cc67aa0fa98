WITH cases AS (
    SELECT source_id, date_trunc('month', submitted_on) AS opened_in, date_trunc('month', decided_on) AS closed_in
    FROM {{processing_days}}
    WHERE submitted_on IS NOT NULL AND (decided_on IS NULL OR decided_on >= submitted_on)
),
months AS (
    SELECT source_id,
        unnest(generate_series(min(opened_in), max(greatest(opened_in, closed_in)), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM cases
    GROUP BY source_id
)
SELECT source_id, month_start,
    count(*) FILTER (opened_in = month_start) AS opened,
    count(*) FILTER (closed_in = month_start) AS closed,
    count(*) FILTER (opened_in <= month_start AND (closed_in IS NULL OR closed_in > month_start)) AS backlog
FROM months JOIN cases USING (source_id)
GROUP BY ALL
