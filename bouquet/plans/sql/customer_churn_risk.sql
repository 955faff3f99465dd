-- Days since the last visit against each customer's mean gap between active days, as of 2025-12-31.
WITH days AS (
    SELECT DISTINCT customer_id, CAST(event_time AS DATE) AS d FROM stg_website_events
    WHERE CAST(event_time AS DATE) <= DATE '2025-12-31'
), per AS (
    SELECT customer_id, count(*) AS active_days, min(d) AS first_active_date, max(d) AS last_active_date FROM days GROUP BY 1
), scored AS (
    SELECT *, CASE WHEN active_days > 1 THEN date_diff('day', first_active_date, last_active_date)::DOUBLE / (active_days - 1) END AS mean_gap_days,
           date_diff('day', last_active_date, DATE '2025-12-31') AS days_since_last_visit
    FROM per
)
SELECT customer_id, active_days, first_active_date, last_active_date, mean_gap_days, days_since_last_visit,
       days_since_last_visit / nullif(mean_gap_days, 0) AS risk_ratio,
       active_days >= 3 AND coalesce(days_since_last_visit / nullif(mean_gap_days, 0), 0) >= 3.0 AS at_risk
FROM scored
