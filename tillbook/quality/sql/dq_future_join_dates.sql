-- uses: clean_customers
SELECT * FROM clean_customers WHERE join_date > DATE '2026-04-01'
