-- Kaplan-Meier curve of second purchases, watched until the end of 2025.
WITH bought AS (
    SELECT DISTINCT customer_id, event_id, event_time, platform FROM stg_website_events
    WHERE event_name = 'purchase' AND event_time::DATE <= DATE '2025-12-31'
), buyers AS (
    SELECT customer_id, list((event_time::DATE, platform) ORDER BY event_time, event_id) AS own FROM bought GROUP BY 1
), waits AS (SELECT own[1][2] AS platform, coalesce(own[2][1], DATE '2025-12-31') - own[1][1] AS days, len(own) > 1 AS back FROM buyers),
steps AS (
    SELECT platform, days, (SELECT count(*) FROM waits o WHERE o.platform = w.platform AND o.days >= w.days) AS at_risk, count(*) AS returned
    FROM waits w WHERE back GROUP BY platform, days
)
SELECT *, product(1 - returned::DOUBLE / at_risk) OVER (PARTITION BY platform ORDER BY days) AS not_returned_share FROM steps
