-- Customers by month of first purchase and how many buy in each later month.
WITH p AS (SELECT DISTINCT * FROM stg_website_events WHERE event_name = 'purchase'),
cohorts AS (SELECT customer_id, min(CAST(date_trunc('month', event_time) AS DATE)) AS cohort_month FROM p GROUP BY 1),
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', event_time) AS DATE) AS month FROM p),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
counts AS (
    SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month) AS months_since, count(*) AS active_customers
    FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, s.cohort_size, c.active_customers,
       c.active_customers::DOUBLE / s.cohort_size AS retention_rate
FROM counts c JOIN sizes s USING (cohort_month)
WHERE c.months_since >= 0
