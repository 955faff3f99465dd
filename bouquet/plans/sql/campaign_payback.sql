-- Each campaign's spend against what the customers it won have bought, day by day since their first touch.
WITH won AS (
    SELECT customer_id, min((event_time, order_id, campaign_id)) AS first FROM stg_website_hits WHERE campaign_id <> -1 GROUP BY 1
), bought AS (
    SELECT DISTINCT customer_id, event_id, event_time, event_value FROM stg_website_events WHERE event_name = 'purchase'
), sales AS (
    SELECT first[3] AS campaign_id, (epoch_ms(event_time) - epoch_ms(first[1])) // 86400000 AS day, event_value
    FROM won JOIN bought USING (customer_id) WHERE event_time >= first[1]
), spend AS (
    SELECT campaign_id, sum(cost) AS total_spend, (SELECT count(*) FROM won WHERE first[3] = a.campaign_id) AS won_customers
    FROM raw_marketing_campaign_events a GROUP BY 1
), days AS (SELECT DISTINCT campaign_id, day FROM sales UNION SELECT campaign_id, 0 FROM spend)
SELECT campaign_id, won_customers, total_spend, total_spend::DOUBLE / nullif(won_customers, 0) AS cost_per_customer,
       coalesce((SELECT sum(event_value) FROM sales WHERE sales.campaign_id = spend.campaign_id), 0) AS revenue,
       (SELECT min(day) FROM days WHERE days.campaign_id = spend.campaign_id AND won_customers > 0 AND total_spend <=
           (SELECT coalesce(sum(event_value), 0) FROM sales WHERE sales.campaign_id = days.campaign_id AND sales.day <= days.day)) AS payback_days
FROM spend
