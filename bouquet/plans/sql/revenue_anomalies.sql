-- Daily revenue against the same weekday of the eight weeks before.
WITH days AS (
    SELECT d::DATE AS metric_date, coalesce((SELECT sum(event_value) FROM stg_website_events e WHERE event_name = 'purchase' AND event_time::DATE = d::DATE), 0) AS revenue
    FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
), history AS (
    SELECT a.metric_date, median(b.revenue::DOUBLE) AS expected, list(b.revenue::DOUBLE) AS past
    FROM days a JOIN days b ON a.metric_date - b.metric_date IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY 1 HAVING count(*) = 8
), spreads AS (SELECT *, 1.4826::DOUBLE * list_median(list_transform(past, lambda x: abs(x - expected))) AS spread FROM history)
SELECT metric_date, revenue, expected, spread,
       CASE WHEN expected IS NULL THEN NULL WHEN revenue - expected > 3 * spread THEN 'high' WHEN expected - revenue > 3 * spread THEN 'low' ELSE 'normal' END AS verdict
FROM days LEFT JOIN spreads USING (metric_date)
