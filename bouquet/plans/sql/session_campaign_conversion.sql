-- Visits (30-minute gaps) opened by a paid hit, per campaign id, and how many bought.
WITH e AS (SELECT DISTINCT * FROM stg_website_events), flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_ms(event_time) - epoch_ms(lag(event_time) OVER w) > 1800000 THEN 1 ELSE 0 END AS is_new
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY customer_id ORDER BY event_time, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
), visits AS (
    SELECT customer_id, session_no, first(event_id ORDER BY event_time, event_id) AS entry_event_id,
           count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
           sum(event_value) FILTER (WHERE event_name = 'purchase') AS revenue
    FROM numbered GROUP BY 1, 2
), entries AS (
    SELECT DISTINCT order_id AS entry_event_id, campaign_id FROM stg_website_hits WHERE campaign_id <> -1
)
SELECT en.campaign_id, count(*) AS sessions, count(*) FILTER (WHERE v.purchases > 0) AS converted_sessions,
       round(count(*) FILTER (WHERE v.purchases > 0)::DOUBLE / count(*) * 100, 2) AS conversion_rate,
       sum(v.revenue) AS revenue
FROM visits v JOIN entries en USING (entry_event_id)
GROUP BY 1
