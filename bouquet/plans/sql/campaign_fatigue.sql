-- Hits of a campaign by how many of its hits the customer saw before, and whether a purchase follows in the same visit.
WITH e AS (SELECT DISTINCT * FROM stg_website_events), flagged AS (
    SELECT *, coalesce(epoch_ms(event_time) - epoch_ms(lag(event_time) OVER w) <= 1800000, false) AS goes_on
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
), visits AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY customer_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS visit
    FROM flagged
), bought AS (
    SELECT *, max(event_time) FILTER (event_name = 'purchase') OVER (PARTITION BY customer_id, visit) AS last_purchase FROM visits
), hits AS (
    SELECT h.campaign_id, b.last_purchase > b.event_time AS converts,
           row_number() OVER (PARTITION BY h.customer_id, h.campaign_id ORDER BY h.event_time, h.order_id) - 1 AS earlier_hits
    FROM (SELECT DISTINCT order_id, customer_id, event_time, campaign_id FROM stg_website_hits WHERE campaign_id <> -1) h
    JOIN bought b ON b.event_id = h.order_id
)
SELECT campaign_id, earlier_hits, count(*) AS hits, count(*) FILTER (converts) AS converting_hits,
       round(count(*) FILTER (converts) / count(*) * 100, 2) AS conversion_rate
FROM hits GROUP BY ALL
