-- uses: merge_transaction_feed as fact_transactions, monthly_customer_transactions
SELECT * FROM monthly_customer_transactions
