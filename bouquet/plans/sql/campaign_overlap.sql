-- Customers shared by each pair of paid campaign ids (pair-join form).
WITH reach AS (
    SELECT DISTINCT campaign_id, customer_id FROM stg_website_hits
    WHERE campaign_id <> -1 AND customer_id IS NOT NULL
), sizes AS (SELECT campaign_id, count(*) AS n FROM reach GROUP BY 1),
shared AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_customers
    FROM reach a JOIN reach b ON a.customer_id = b.customer_id AND a.campaign_id < b.campaign_id
    GROUP BY 1, 2
)
SELECT s.campaign_a, s.campaign_b, s.shared_customers, sa.n AS reach_a, sb.n AS reach_b,
       s.shared_customers::DOUBLE / (sa.n + sb.n - s.shared_customers) AS jaccard
FROM shared s JOIN sizes sa ON sa.campaign_id = s.campaign_a JOIN sizes sb ON sb.campaign_id = s.campaign_b
