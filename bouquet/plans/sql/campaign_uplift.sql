-- Daily arrivals of a campaign against organic ones of the same month and purchase habit.
WITH bought AS (SELECT DISTINCT customer_id, event_id, event_time FROM stg_website_events WHERE event_name = 'purchase'),
came AS (
    SELECT customer_id, min(event_time) AS start, list(DISTINCT campaign_id) FILTER (campaign_id <> -1) AS campaigns
    FROM stg_website_hits GROUP BY customer_id, event_time::DATE
), judged AS (
    SELECT came.customer_id, start, any_value(campaigns) AS campaigns, date_trunc('month', start) AS month,
           count(*) FILTER (event_time < start) AS earlier,
           coalesce(bool_or(event_time > start AND epoch_ms(event_time) - epoch_ms(start) <= 30 * 86400000::BIGINT), false) AS succeeds
    FROM came LEFT JOIN bought USING (customer_id) GROUP BY came.customer_id, start
), classed AS (
    SELECT *, CASE WHEN earlier < 3 THEN earlier WHEN earlier < 5 THEN 3 WHEN earlier < 10 THEN 5 ELSE 10 END AS habit FROM judged
), organic AS (SELECT month, habit, avg(succeeds::INT) AS share FROM classed WHERE campaigns IS NULL GROUP BY ALL)
SELECT campaign_id, count(*) AS arrivals, count(share) AS compared, avg(succeeds::INT) FILTER (share IS NOT NULL) AS purchase_rate,
       avg(share) AS expected_rate, avg(succeeds::INT) FILTER (share IS NOT NULL) - avg(share) AS uplift
FROM (SELECT *, unnest(campaigns) AS campaign_id FROM classed) LEFT JOIN organic USING (month, habit) GROUP BY campaign_id
