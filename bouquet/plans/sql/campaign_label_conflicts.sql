-- Campaign ids with two or more (name, type) labels, one row per label.
WITH labels AS (
    SELECT campaign_id, campaign_name, c_name, count(*) AS ad_rows, min(event_time) AS first_time,
           max(event_time) AS last_time
    FROM raw_marketing_campaign_events GROUP BY 1, 2, 3
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS labels FROM labels) WHERE labels >= 2
