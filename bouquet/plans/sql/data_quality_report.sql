-- The 25 declared uniqueness and not-null tests with their failing counts.
WITH u AS (
    SELECT 'raw_flower_orders' AS relation, 'order_id' AS column_name, (SELECT count(*) FROM (SELECT order_id FROM raw_flower_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'raw_customers', 'id', (SELECT count(*) FROM (SELECT id FROM raw_customers WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'raw_customers', 'email', (SELECT count(*) FROM (SELECT email FROM raw_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'raw_addresses', 'address_id', (SELECT count(*) FROM (SELECT address_id FROM raw_addresses WHERE address_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'raw_website_events', 'event_id', (SELECT count(*) FROM (SELECT event_id FROM raw_website_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_website_events', 'event_id', (SELECT count(*) FROM (SELECT event_id FROM stg_website_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_id', (SELECT count(*) FROM (SELECT campaign_id FROM stg_marketing_campaigns WHERE campaign_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_customers', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'platform_performance_metrics', 'platform', (SELECT count(*) FROM (SELECT platform FROM platform_performance_metrics WHERE platform IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'rolling_metrics', 'metric_date', (SELECT count(*) FROM (SELECT metric_date FROM rolling_metrics WHERE metric_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
), n AS (
    SELECT 'raw_flower_orders' AS relation, 'order_id' AS column_name, (SELECT count(*) FROM raw_flower_orders WHERE order_id IS NULL) AS failures
    UNION ALL SELECT 'raw_customers', 'id', (SELECT count(*) FROM raw_customers WHERE id IS NULL)
    UNION ALL SELECT 'raw_addresses', 'address_id', (SELECT count(*) FROM raw_addresses WHERE address_id IS NULL)
    UNION ALL SELECT 'raw_website_events', 'event_id', (SELECT count(*) FROM raw_website_events WHERE event_id IS NULL)
    UNION ALL SELECT 'stg_website_events', 'event_id', (SELECT count(*) FROM stg_website_events WHERE event_id IS NULL)
    UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_id', (SELECT count(*) FROM stg_marketing_campaigns WHERE campaign_id IS NULL)
    UNION ALL SELECT 'stg_customers', 'customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'platform_performance_metrics', 'platform', (SELECT count(*) FROM platform_performance_metrics WHERE platform IS NULL)
    UNION ALL SELECT 'rolling_metrics', 'metric_date', (SELECT count(*) FROM rolling_metrics WHERE metric_date IS NULL)
    UNION ALL SELECT 'agg_events_and_campaigns', 'distinct_events', (SELECT count(*) FROM agg_events_and_campaigns WHERE distinct_events IS NULL)
    UNION ALL SELECT 'agg_events_ranked', 'campaign_id', (SELECT count(*) FROM agg_events_ranked WHERE campaign_id IS NULL)
    UNION ALL SELECT 'agg_events_ranked', 'total_num_events', (SELECT count(*) FROM agg_events_ranked WHERE total_num_events IS NULL)
    UNION ALL SELECT 'rolling_metrics', 'daily_orders', (SELECT count(*) FROM rolling_metrics WHERE daily_orders IS NULL)
    UNION ALL SELECT 'rolling_metrics', 'daily_revenue', (SELECT count(*) FROM rolling_metrics WHERE daily_revenue IS NULL)
    UNION ALL SELECT 'rolling_metrics', 'daily_active_users', (SELECT count(*) FROM rolling_metrics WHERE daily_active_users IS NULL)
)
SELECT relation, column_name, 'unique' AS test, failures, failures = 0 AS passed FROM u
UNION ALL
SELECT relation, column_name, 'not_null' AS test, failures, failures = 0 AS passed FROM n
