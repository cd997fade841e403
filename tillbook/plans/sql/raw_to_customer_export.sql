-- uses: loaded_customers as dim_customers, loaded_accounts as dim_accounts
-- uses: loaded_transactions as fact_transactions, loaded_loans as fact_loans, customer_export
SELECT * FROM customer_export
ORDER BY customer_id
