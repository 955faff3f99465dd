-- One scorecard per paid campaign id.
WITH h AS (SELECT * FROM stg_website_hits WHERE campaign_id <> -1),
base AS (
    SELECT campaign_id, count(DISTINCT (campaign_name, campaign_type)) AS labels, count(DISTINCT customer_id) AS visitors
    FROM h GROUP BY 1
), spend AS (SELECT campaign_id, sum(cost) AS total_spend FROM raw_marketing_campaign_events GROUP BY 1),
retention AS (
    SELECT h.campaign_id,
           count(DISTINCT CASE WHEN date_diff('day', h.event_time, e.event_time) BETWEEN 1 AND 30 THEN e.customer_id END) AS day_30_retained
    FROM h LEFT JOIN stg_website_events e ON e.customer_id = h.customer_id AND e.event_time > h.event_time
    GROUP BY 1
), ft AS (SELECT campaign_id, sum(purchase_value) AS first_touch_revenue FROM purchase_first_touch GROUP BY 1),
lt AS (SELECT campaign_id, sum(purchase_value) AS last_touch_revenue FROM purchase_last_touch GROUP BY 1)
SELECT b.campaign_id, b.labels, b.visitors, s.total_spend, r.day_30_retained, ft.first_touch_revenue, lt.last_touch_revenue,
       ft.first_touch_revenue::DOUBLE / nullif(s.total_spend::DOUBLE, 0) AS roas_first,
       lt.last_touch_revenue::DOUBLE / nullif(s.total_spend::DOUBLE, 0) AS roas_last
FROM base b LEFT JOIN spend s USING (campaign_id) LEFT JOIN retention r USING (campaign_id)
LEFT JOIN ft USING (campaign_id) LEFT JOIN lt USING (campaign_id)
