-- Recency, frequency and monetary quintiles of purchasing customers as of 2025-12-31.
WITH p AS (
    SELECT DISTINCT * FROM stg_website_events
    WHERE event_name = 'purchase' AND CAST(event_time AS DATE) <= DATE '2025-12-31'
), s AS (
    SELECT customer_id, date_diff('day', max(CAST(event_time AS DATE)), DATE '2025-12-31') AS recency_days,
           count(*) AS frequency, sum(event_value) AS monetary
    FROM p GROUP BY 1
), scored AS (
    SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS r_score,
           ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
           ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id) AS m_score
    FROM s
)
SELECT *, r_score * 100 + f_score * 10 + m_score AS rfm FROM scored
