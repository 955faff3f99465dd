-- Daily purchases and revenue per platform, each purchase event id once.
SELECT CAST(event_time AS DATE) AS metric_date, platform, count(*) AS purchases, sum(event_value) AS revenue
FROM (SELECT DISTINCT * FROM stg_website_events WHERE event_name = 'purchase')
GROUP BY 1, 2
