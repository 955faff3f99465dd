-- After merging every row: one row per valid order id (repeated rows are copies).
SELECT DISTINCT * FROM stg_flower_orders
