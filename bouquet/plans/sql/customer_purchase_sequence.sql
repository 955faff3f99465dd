-- Purchase rows numbered per customer with the previous purchase's time and amount.
SELECT customer_id, event_id AS purchase_id, event_time AS purchase_time, event_value AS purchase_amount,
       row_number() OVER w AS purchase_number,
       lag(event_time) OVER w AS prev_purchase_time, lag(event_value) OVER w AS prev_purchase_amount,
       date_diff('day', lag(event_time) OVER w, event_time) AS days_since_last_purchase,
       event_value - coalesce(lag(event_value) OVER w, 0) AS purchase_amount_change
FROM stg_website_events WHERE event_name = 'purchase'
WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
