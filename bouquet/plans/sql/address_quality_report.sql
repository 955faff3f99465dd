-- Addresses whose state or city need trimming or case folding, with the customers and orders affected.
WITH flagged AS (
    SELECT address_id, state, city, upper(trim(state)) AS state_fixed,
           array_to_string(list_transform(string_split(trim(city), ' '),
                           lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS city_fixed
    FROM raw_addresses
), issues AS (
    SELECT *, concat_ws(',',
               CASE WHEN state IS NULL THEN 'state_missing' WHEN state <> state_fixed THEN 'state_format' END,
               CASE WHEN city IS NULL THEN 'city_missing' WHEN city <> city_fixed THEN 'city_format' END) AS issue
    FROM flagged
), per_customer AS (
    SELECT customer_id, count(DISTINCT order_id) AS n FROM stg_flower_orders GROUP BY 1
), per_address AS (
    SELECT c.address_id, count(*) AS customers, coalesce(sum(o.n), 0) AS orders
    FROM raw_customers c LEFT JOIN per_customer o ON o.customer_id = c.id GROUP BY 1
)
SELECT i.address_id, i.state, i.city, i.state_fixed, i.city_fixed, i.issue,
       coalesce(p.customers, 0) AS customers, coalesce(p.orders, 0) AS orders
FROM issues i LEFT JOIN per_address p ON p.address_id = i.address_id
WHERE i.issue <> ''
