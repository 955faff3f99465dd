-- Transitions between consecutive event names of a customer, events counted once.
WITH e AS (SELECT DISTINCT * FROM stg_website_events), seq AS (
    SELECT customer_id, event_name AS from_event, event_time,
           lead(event_name) OVER w AS to_event, lead(event_time) OVER w AS next_time,
           lead(event_id) OVER w AS next_id
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)
), pairs AS (
    SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
           avg(date_diff('second', event_time, next_time)) AS avg_seconds
    FROM seq WHERE next_id IS NOT NULL GROUP BY 1, 2
)
SELECT from_event, to_event, transitions, customers,
       transitions::DOUBLE / sum(transitions) OVER (PARTITION BY from_event) AS probability, avg_seconds
FROM pairs
