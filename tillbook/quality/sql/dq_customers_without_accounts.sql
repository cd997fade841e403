-- uses: clean_customers
SELECT * FROM clean_customers ANTI JOIN dim_accounts USING (customer_id)
