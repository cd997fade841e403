-- uses: duplicate_customer_clusters
SELECT a.* REPLACE (coalesce(master_customer_id, a.customer_id) AS customer_id)
FROM dim_accounts a LEFT JOIN duplicate_customer_clusters c ON a.customer_id = c.customer_id
