-- Touches numbered by the purchases before them; a touch on a purchase's instant comes before it.
WITH touch AS (
    SELECT DISTINCT customer_id, event_time, order_id, campaign_id FROM stg_website_hits WHERE campaign_id <> -1
), bought AS (
    SELECT DISTINCT customer_id, event_time FROM stg_website_events WHERE event_name = 'purchase'
), placed AS (
    SELECT touch.*, (SELECT count(*) FROM bought b WHERE b.customer_id = touch.customer_id AND b.event_time < touch.event_time) AS journey,
           EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = touch.customer_id AND b.event_time >= touch.event_time) AS ended
    FROM touch
), steps AS (
    SELECT *, lag(campaign_id) OVER (PARTITION BY customer_id, journey ORDER BY event_time, order_id) AS before FROM placed
), journeys AS (
    SELECT string_agg(campaign_id, '>' ORDER BY event_time, order_id) AS path, count(*) AS touches, bool_or(ended) AS ended
    FROM steps WHERE campaign_id IS DISTINCT FROM before GROUP BY customer_id, journey
), paths AS (
    SELECT path, touches, count(*) AS journeys, count(*) FILTER (ended) AS purchases FROM journeys GROUP BY ALL
)
SELECT *, round(purchases::DOUBLE / journeys * 100, 2) AS conversion_rate, rank() OVER (ORDER BY purchases DESC) AS path_rank
FROM paths WHERE purchases > 0
