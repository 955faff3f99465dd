-- Orders against purchase events per customer and day.
WITH o AS (
    SELECT customer_id, CAST(order_time AS DATE) AS activity_date, count(*) AS orders, sum(order_value) AS order_amount
    FROM (SELECT DISTINCT * FROM stg_flower_orders) GROUP BY 1, 2
), p AS (
    SELECT customer_id, CAST(event_time AS DATE) AS activity_date, count(*) AS purchase_events,
           sum(event_value) AS purchase_amount
    FROM (SELECT DISTINCT * FROM stg_website_events WHERE event_name = 'purchase') GROUP BY 1, 2
)
SELECT coalesce(o.customer_id, p.customer_id) AS customer_id, coalesce(o.activity_date, p.activity_date) AS activity_date,
       coalesce(o.orders, 0) AS orders, o.order_amount, coalesce(p.purchase_events, 0) AS purchase_events, p.purchase_amount,
       CASE WHEN coalesce(p.purchase_events, 0) = 0 THEN 'orders_only'
            WHEN coalesce(o.orders, 0) = 0 THEN 'events_only'
            WHEN o.orders = p.purchase_events AND o.order_amount = p.purchase_amount THEN 'matched'
            ELSE 'mismatch' END AS status
FROM o FULL OUTER JOIN p ON o.customer_id = p.customer_id AND o.activity_date = p.activity_date
