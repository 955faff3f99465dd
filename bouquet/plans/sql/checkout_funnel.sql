-- Visits per start day and first platform reaching each step of the checkout funnel.
WITH e AS (SELECT DISTINCT * FROM stg_website_events), flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_ms(event_time) - epoch_ms(lag(event_time) OVER w) > 1800000 THEN 1 ELSE 0 END AS is_new
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY customer_id ORDER BY event_time, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
), visits AS (
    SELECT customer_id, session_no, min(event_time) AS session_start,
           first(platform ORDER BY event_time, event_id) AS platform,
           max(CASE WHEN event_name = 'view_product' THEN 1 ELSE 0 END) AS v,
           max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
           max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS k,
           max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p
    FROM numbered GROUP BY 1, 2
), daily AS (
    SELECT CAST(session_start AS DATE) AS metric_date, platform, count(*) AS sessions,
           sum(v) AS view_product_sessions, sum(v * c) AS add_to_cart_sessions,
           sum(v * c * k) AS begin_checkout_sessions, sum(v * c * k * p) AS purchase_sessions
    FROM visits GROUP BY 1, 2
)
SELECT *, add_to_cart_sessions::DOUBLE / nullif(view_product_sessions, 0) AS view_to_cart_rate,
       begin_checkout_sessions::DOUBLE / nullif(add_to_cart_sessions, 0) AS cart_to_checkout_rate,
       purchase_sessions::DOUBLE / nullif(begin_checkout_sessions, 0) AS checkout_to_purchase_rate
FROM daily
