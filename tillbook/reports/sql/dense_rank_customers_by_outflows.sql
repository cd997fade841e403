-- uses: customer_360
SELECT customer_id, first_name, last_name, total_outflows,
       dense_rank() OVER largest_first AS dense_outflow_rank
FROM customer_360
WINDOW largest_first AS (ORDER BY total_outflows DESC)
ORDER BY total_outflows DESC, customer_id
