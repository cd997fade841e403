-- uses: customer_360
SELECT customer_id, first_name, last_name, total_inflows, total_outflows, churn_risk
FROM customer_360
WHERE total_inflows > 5000
ORDER BY total_inflows DESC, customer_id
