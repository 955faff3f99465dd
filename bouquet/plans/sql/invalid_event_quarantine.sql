-- Raw events that fail validation, with the first failed check.
SELECT event_id, customer_id, event_time, event_name, platform,
       CASE WHEN event_time IS NULL THEN 'event_time_null'
            WHEN customer_id IS NULL THEN 'customer_id_null'
            WHEN event_name IS NULL THEN 'event_name_null'
            WHEN platform IS NULL THEN 'platform_null'
            ELSE 'event_time_not_positive' END AS reason
FROM raw_website_events
WHERE event_time IS NULL OR customer_id IS NULL OR event_name IS NULL OR platform IS NULL OR event_time <= 0
