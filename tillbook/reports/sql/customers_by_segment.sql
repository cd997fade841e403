-- uses: clean_customers
SELECT min(customer_segment) AS customer_segment, count(*) AS customers_count
FROM clean_customers
GROUP BY lower(customer_segment)
ORDER BY 2 DESC, 1 NULLS FIRST
