-- Visits split by more than 30 minutes of inactivity, one row each.
WITH e AS (SELECT DISTINCT * FROM stg_website_events), flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_ms(event_time) - epoch_ms(lag(event_time) OVER w) > 1800000 THEN 1 ELSE 0 END AS is_new
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY customer_id ORDER BY event_time, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'page_hit') AS page_hits,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       coalesce(sum(event_value) FILTER (WHERE event_name = 'purchase'), 0) AS revenue,
       first(platform ORDER BY event_time, event_id) AS first_platform,
       count(*) FILTER (WHERE event_name = 'purchase') > 0 AS converted
FROM numbered GROUP BY customer_id, session_no
