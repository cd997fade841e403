-- uses: customer_360
SELECT customer_id, first_name, last_name, total_inflows, rank() OVER largest_first AS inflow_rank
FROM customer_360
WINDOW largest_first AS (ORDER BY total_inflows DESC)
ORDER BY total_inflows DESC, customer_id
