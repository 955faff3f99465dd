-- Visits with and without an apply_coupon event per campaign of the first paid hit and first platform.
WITH e AS (SELECT DISTINCT * FROM stg_website_events), flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_ms(event_time) - epoch_ms(lag(event_time) OVER w) > 1800000 THEN 1 ELSE 0 END AS is_new
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY customer_id ORDER BY event_time, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
), visits AS (
    SELECT coalesce(first(h.campaign_id ORDER BY n.event_time, n.event_id) FILTER (WHERE h.campaign_id IS NOT NULL), -1) AS campaign_id,
           first(n.platform ORDER BY n.event_time, n.event_id) AS platform, bool_or(event_name = 'apply_coupon') AS coupon,
           bool_or(event_name = 'purchase') AS bought, coalesce(sum(event_value) FILTER (WHERE event_name = 'purchase'), 0) AS revenue
    FROM numbered n LEFT JOIN (SELECT DISTINCT order_id, campaign_id FROM stg_website_hits WHERE campaign_id <> -1) h ON n.event_id = h.order_id
    GROUP BY customer_id, session_no
)
SELECT campaign_id, platform,
       count(*) FILTER (WHERE coupon) AS coupon_visits, count(*) FILTER (WHERE coupon AND bought) AS coupon_purchases,
       coalesce(sum(revenue) FILTER (WHERE coupon), 0) AS coupon_value,
       round(100.0 * count(*) FILTER (WHERE coupon AND bought) / nullif(count(*) FILTER (WHERE coupon), 0), 2) AS coupon_rate,
       count(*) FILTER (WHERE NOT coupon) AS plain_visits, count(*) FILTER (WHERE NOT coupon AND bought) AS plain_purchases,
       coalesce(sum(revenue) FILTER (WHERE NOT coupon), 0) AS plain_value,
       round(100.0 * count(*) FILTER (WHERE NOT coupon AND bought) / nullif(count(*) FILTER (WHERE NOT coupon), 0), 2) AS plain_rate
FROM visits GROUP BY 1, 2
