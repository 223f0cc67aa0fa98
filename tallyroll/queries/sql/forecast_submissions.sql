WITH counts AS (
    SELECT source_id, date_diff('month', DATE '2000-01-01', submitted_on) AS month_no, count(*) AS n
    FROM {{processing_days}}
    WHERE submitted_on IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT source_id, unnest(generate_series(min(month_no), (SELECT max(month_no) FROM counts))) AS month_no
    FROM counts
    GROUP BY source_id
),
trends AS (
    SELECT source_id, count(*)::INT AS months, avg(month_no) AS middle, avg(coalesce(n, 0)) AS mean,
        if(months = 1, 0, regr_slope(coalesce(n, 0), month_no)) AS slope,
        max(month_no) + unnest([1, 2, 3]) AS ahead
    FROM series LEFT JOIN counts USING (source_id, month_no)
    GROUP BY source_id
)
SELECT source_id, (DATE '2000-01-01' + to_months(ahead::INT))::DATE AS month_start, months,
    greatest(mean + slope * (ahead - middle), 0) AS forecast
FROM trends
