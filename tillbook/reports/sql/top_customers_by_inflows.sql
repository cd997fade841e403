-- uses: rank_customers_by_inflows
SELECT customer_id, total_inflows, inflow_rank AS rank FROM rank_customers_by_inflows
