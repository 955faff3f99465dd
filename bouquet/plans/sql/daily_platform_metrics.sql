-- Daily users, events, purchases and purchase revenue per platform.
SELECT CAST(event_time AS DATE) AS metric_date, platform, count(DISTINCT customer_id) AS active_users,
       count(DISTINCT event_id) AS total_events,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN event_id END) AS purchases,
       coalesce(sum(CASE WHEN event_name = 'purchase' THEN event_value END), 0) AS revenue
FROM stg_website_events GROUP BY 1, 2
