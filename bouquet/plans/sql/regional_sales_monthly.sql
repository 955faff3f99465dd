-- Orders per month and home state of the customer, with the state's share of the month's value.
WITH o AS (SELECT DISTINCT * FROM stg_flower_orders), sales AS (
    SELECT date_trunc('month', order_time)::TIMESTAMP AS revenue_month,
           nullif(upper(regexp_replace(a.state, '^\s+|\s+$', '', 'g')), '') AS state,
           count(*) AS orders, count(DISTINCT o.customer_id) AS customers, sum(order_value) AS order_value
    FROM o LEFT JOIN raw_customers c ON o.customer_id = c.id LEFT JOIN raw_addresses a USING (address_id)
    GROUP BY 1, 2
)
SELECT *, order_value::DOUBLE / nullif(sum(order_value) OVER (PARTITION BY revenue_month), 0)::DOUBLE AS value_share FROM sales
