-- One row per performance tier of the ranked traffic rows.
WITH ranked AS (
    SELECT campaign_id, total_num_events,
           percent_rank() OVER (ORDER BY total_num_events) AS pr
    FROM stg_web_events_per_campaign
)
SELECT CASE WHEN pr >= 0.75 THEN 'Top Performer' WHEN pr >= 0.50 THEN 'Above Average'
            WHEN pr >= 0.25 THEN 'Below Average' ELSE 'Low Performer' END AS performance_tier,
       count(DISTINCT campaign_id) AS campaigns_in_tier, count(*) AS traffic_rows,
       sum(total_num_events) AS tier_total_events, avg(total_num_events) AS tier_avg_events,
       min(total_num_events) AS tier_min_events, max(total_num_events) AS tier_max_events
FROM ranked GROUP BY 1
