-- uses: customer_360
SELECT customer_id, first_name, last_name, transactions_count, total_inflows, total_outflows
FROM customer_360 ANTI JOIN fact_loans USING (customer_id)
WHERE transactions_count >= 5
ORDER BY transactions_count DESC, total_inflows DESC, customer_id
