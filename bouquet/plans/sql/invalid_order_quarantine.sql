-- Raw orders that fail validation, with the first failed check.
SELECT order_id, customer_id, order_time, order_value,
       CASE WHEN order_time IS NULL THEN 'order_time_null'
            WHEN customer_id IS NULL THEN 'customer_id_null'
            WHEN order_value IS NULL THEN 'order_value_null'
            ELSE 'order_time_not_positive' END AS reason
FROM raw_flower_orders
WHERE order_time IS NULL OR customer_id IS NULL OR order_value IS NULL OR order_time <= 0
