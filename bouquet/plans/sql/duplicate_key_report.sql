-- Repeated non-NULL values of the columns declared unique.
SELECT 'raw_flower_orders' AS relation, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n_records
FROM raw_flower_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'raw_customers', 'id', CAST(id AS VARCHAR), count(*) FROM raw_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'raw_customers', 'email', email, count(*) FROM raw_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'raw_addresses', 'address_id', CAST(address_id AS VARCHAR), count(*) FROM raw_addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1
UNION ALL SELECT 'raw_website_events', 'event_id', CAST(event_id AS VARCHAR), count(*) FROM raw_website_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'stg_website_events', 'event_id', CAST(event_id AS VARCHAR), count(*) FROM stg_website_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'stg_marketing_campaigns', 'campaign_id', CAST(campaign_id AS VARCHAR), count(*) FROM stg_marketing_campaigns WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1
UNION ALL SELECT 'stg_customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
