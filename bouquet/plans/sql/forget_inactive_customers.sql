-- Rows that go, or get another customer id, when accounts without activity in 2024 and 2025 are erased.
WITH seen AS (
    SELECT customer_id, event_time AS moment FROM stg_website_events UNION ALL SELECT customer_id, order_time FROM stg_flower_orders
), accounts AS (
    SELECT id, address_id, id IN (SELECT customer_id FROM seen WHERE year(moment) IN (2024, 2025)) AS stays FROM raw_customers
), homes AS (
    SELECT address_id FROM accounts GROUP BY address_id HAVING NOT bool_or(stays)
)
SELECT 'raw_customers' AS table_name, count(*) AS source_rows, count(*) FILTER (NOT stays) AS deleted_rows, 0 AS anonymised_rows FROM accounts
UNION ALL
SELECT 'raw_addresses', count(*), count(homes.address_id), 0 FROM raw_addresses LEFT JOIN homes USING (address_id)
UNION ALL
SELECT 'raw_website_events', count(*), 0, count(*) FILTER (customer_id IN (SELECT id FROM accounts WHERE NOT stays)) FROM raw_website_events
UNION ALL
SELECT 'raw_flower_orders', count(*), 0, count(*) FILTER (customer_id IN (SELECT id FROM accounts WHERE NOT stays)) FROM raw_flower_orders
