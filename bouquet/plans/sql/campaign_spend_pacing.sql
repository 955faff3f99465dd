-- Daily ad spend per campaign id against its average daily spend over its run (idle days included).
WITH daily AS (
    SELECT campaign_id, CAST(make_timestamp(event_time * 1000) AS DATE) AS metric_date, coalesce(sum(cost), 0) AS spend
    FROM raw_marketing_campaign_events WHERE event_time IS NOT NULL GROUP BY 1, 2
), paced AS (
    SELECT *, (sum(spend) OVER (PARTITION BY campaign_id))::DOUBLE
              / (date_diff('day', min(metric_date) OVER (PARTITION BY campaign_id),
                                  max(metric_date) OVER (PARTITION BY campaign_id)) + 1) AS avg_daily_spend
    FROM daily
)
SELECT campaign_id, metric_date, spend, avg_daily_spend,
       spend::DOUBLE / nullif(avg_daily_spend, 0) AS pace_ratio,
       coalesce(spend::DOUBLE / nullif(avg_daily_spend, 0), 0) > 2.0 AS over_pace
FROM paced
