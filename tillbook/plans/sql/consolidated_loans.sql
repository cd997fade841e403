-- uses: duplicate_customer_clusters
SELECT l.* REPLACE (coalesce(master_customer_id, l.customer_id) AS customer_id)
FROM fact_loans l LEFT JOIN duplicate_customer_clusters c ON l.customer_id = c.customer_id
