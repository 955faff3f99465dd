-- Monthly flowers / vases / chocolates revenue per platform and their shares.
WITH o AS (SELECT DISTINCT * FROM stg_flower_orders), m AS (
    SELECT CAST(date_trunc('month', order_time) AS TIMESTAMP) AS revenue_month, platform,
           sum(flowers_amount) AS flowers, sum(vase_amount) AS vases, sum(chocolate_amount) AS chocolates,
           count(DISTINCT CASE WHEN vase_amount > 0 THEN order_id END) AS orders_with_vase,
           count(DISTINCT CASE WHEN chocolate_amount > 0 THEN order_id END) AS orders_with_chocolate
    FROM o GROUP BY 1, 2
)
SELECT *, flowers::DOUBLE / nullif((flowers + vases + chocolates)::DOUBLE, 0) AS flowers_share,
       vases::DOUBLE / nullif((flowers + vases + chocolates)::DOUBLE, 0) AS vases_share,
       chocolates::DOUBLE / nullif((flowers + vases + chocolates)::DOUBLE, 0) AS chocolates_share
FROM m
