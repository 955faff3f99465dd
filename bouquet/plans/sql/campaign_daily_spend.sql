-- Daily ad spend and deliveries per campaign id next to paid visitors and last-touch revenue.
WITH ads AS (
    SELECT campaign_id, CAST(make_timestamp(event_time * 1000) AS DATE) AS metric_date,
           coalesce(sum(cost), 0) AS spend, count(*) AS deliveries
    FROM raw_marketing_campaign_events WHERE event_time IS NOT NULL GROUP BY 1, 2
), visits AS (
    SELECT campaign_id, CAST(event_time AS DATE) AS metric_date, count(DISTINCT customer_id) AS paid_visitors
    FROM stg_website_hits WHERE campaign_id <> -1 GROUP BY 1, 2
), rev AS (
    SELECT campaign_id, CAST(purchase_time AS DATE) AS metric_date, coalesce(sum(purchase_value), 0) AS last_touch_revenue
    FROM purchase_last_touch GROUP BY 1, 2
), keys AS (
    SELECT campaign_id, metric_date FROM ads UNION SELECT campaign_id, metric_date FROM visits
    UNION SELECT campaign_id, metric_date FROM rev
)
SELECT k.campaign_id, k.metric_date, coalesce(a.spend, 0) AS spend, coalesce(a.deliveries, 0) AS deliveries,
       coalesce(v.paid_visitors, 0) AS paid_visitors, coalesce(r.last_touch_revenue, 0) AS last_touch_revenue
FROM keys k LEFT JOIN ads a USING (campaign_id, metric_date) LEFT JOIN visits v USING (campaign_id, metric_date)
LEFT JOIN rev r USING (campaign_id, metric_date)
