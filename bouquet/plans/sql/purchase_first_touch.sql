-- Earliest paid hit at or before each purchase (pair-join form).
WITH p AS (
    SELECT DISTINCT customer_id, event_id, event_time, event_value
    FROM stg_website_events WHERE event_name = 'purchase'
), pairs AS (
    SELECT p.event_id AS purchase_event_id, p.customer_id, p.event_time AS purchase_time,
           p.event_value AS purchase_value, h.order_id AS hit_id, h.event_time AS touch_time,
           h.campaign_id, h.campaign_name, h.campaign_type
    FROM stg_website_hits h JOIN p ON h.customer_id = p.customer_id AND p.event_time >= h.event_time
    WHERE h.campaign_id <> -1
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, purchase_event_id
                                 ORDER BY touch_time, hit_id, campaign_name, campaign_type) AS rn
    FROM pairs
) WHERE rn = 1
