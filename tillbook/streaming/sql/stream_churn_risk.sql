-- uses: customer_360
SELECT customer_id, transactions_count, total_inflows, total_outflows, last_transaction_date,
       days_since_last_transaction, churn_risk
FROM customer_360
