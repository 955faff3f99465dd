-- One row per customer account with identity, address, activity, purchases, orders and first campaign.
WITH e AS (SELECT DISTINCT * FROM stg_website_events), ev AS (
    SELECT customer_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS total_events,
           count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
           sum(event_value) FILTER (WHERE event_name = 'purchase') AS purchase_value
    FROM e GROUP BY 1
), od AS (
    SELECT customer_id, count(*) AS orders, sum(order_value) AS order_revenue
    FROM (SELECT DISTINCT * FROM stg_flower_orders) GROUP BY 1
), ft AS (
    SELECT customer_id, campaign_id AS first_campaign_id FROM (
        SELECT customer_id, campaign_id,
               row_number() OVER (PARTITION BY customer_id ORDER BY event_time, order_id, campaign_id) AS rn
        FROM stg_website_hits WHERE campaign_id <> -1
    ) WHERE rn = 1
)
SELECT c.id AS customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, a.city, a.state,
       ev.first_seen, ev.last_seen, coalesce(ev.total_events, 0) AS total_events,
       coalesce(ev.purchases, 0) AS purchases, ev.purchase_value,
       coalesce(od.orders, 0) AS orders, od.order_revenue, ft.first_campaign_id
FROM raw_customers c
LEFT JOIN raw_addresses a ON a.address_id = c.address_id
LEFT JOIN ev ON ev.customer_id = c.id
LEFT JOIN od ON od.customer_id = c.id
LEFT JOIN ft ON ft.customer_id = c.id
