-- Hours from a customer's first hit of a paid campaign to their next purchase.
WITH firsts AS (
    SELECT campaign_id, customer_id, min(event_time) AS t0 FROM stg_website_hits
    WHERE campaign_id <> -1 GROUP BY 1, 2
), p AS (SELECT DISTINCT customer_id, event_id, event_time FROM stg_website_events WHERE event_name = 'purchase'),
conv AS (
    SELECT f.campaign_id, f.customer_id, (epoch_ms(min(p.event_time)) - epoch_ms(f.t0)) / 3600000.0 AS hours
    FROM firsts f JOIN p ON p.customer_id = f.customer_id AND p.event_time > f.t0
    GROUP BY f.campaign_id, f.customer_id, f.t0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY hours, customer_id) AS rn,
           count(*) OVER (PARTITION BY campaign_id) AS n
    FROM conv
)
SELECT campaign_id, count(*) AS converters, avg(hours) AS mean_hours,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN hours END) AS median_hours, max(hours) AS max_hours
FROM ranked GROUP BY 1
