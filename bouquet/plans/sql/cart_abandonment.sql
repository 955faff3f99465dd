-- Visits with an add_to_cart, per start day and first platform, and what is left in the cart after the last purchase.
WITH e AS (SELECT DISTINCT * FROM stg_website_events), flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_ms(event_time) - epoch_ms(lag(event_time) OVER w) > 1800000 THEN 1 ELSE 0 END AS is_new
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY customer_id ORDER BY event_time, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
), placed AS (
    SELECT *, row_number() OVER v AS place,
           max(CASE WHEN event_name = 'purchase' THEN (event_time, event_id) END) OVER (PARTITION BY customer_id, session_no) AS bought
    FROM numbered WINDOW v AS (PARTITION BY customer_id, session_no ORDER BY event_time, event_id)
), changes AS (
    SELECT *, CASE WHEN bought IS NOT NULL AND (event_time, event_id) <= bought THEN 0
                   WHEN event_name = 'add_to_cart' THEN 1 WHEN event_name = 'remove_from_cart' THEN -1 ELSE 0 END AS change
    FROM placed
), visits AS (
    SELECT min(event_time) AS session_start, max(platform) FILTER (WHERE place = 1) AS platform,
           sum(change) AS items, greatest(coalesce(sum(change * event_value), 0), 0) AS value
    FROM changes GROUP BY customer_id, session_no HAVING count(*) FILTER (WHERE event_name = 'add_to_cart') > 0
)
SELECT CAST(session_start AS DATE) AS metric_date, platform, count(*) AS cart_sessions,
       count(*) FILTER (WHERE items > 0) AS abandoned_sessions,
       (count(*) FILTER (WHERE items > 0))::DOUBLE / count(*) AS abandonment_rate,
       coalesce(sum(value) FILTER (WHERE items > 0), 0) AS abandoned_cart_value
FROM visits GROUP BY 1, 2
