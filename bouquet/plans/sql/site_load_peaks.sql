-- Visits open at every instant at which one starts, or at midnight when one runs on; the busiest of them per date.
WITH parts AS (
    SELECT d::DATE AS metric_date, greatest(session_start, d) AS opens, session_end AS closes
    FROM (SELECT *, unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS d FROM web_sessions)
), instants AS (
    SELECT a.metric_date, a.opens, count(*) AS n
    FROM (SELECT DISTINCT metric_date, opens FROM parts) a JOIN parts b ON a.metric_date = b.metric_date AND a.opens BETWEEN b.opens AND b.closes
    GROUP BY ALL
)
SELECT metric_date, (SELECT count(*) FROM parts p WHERE p.metric_date = i.metric_date) AS visits, max(n) AS peak_visits, arg_max(opens, (n, -epoch_ms(opens))) AS peak_time
FROM instants i GROUP BY metric_date
