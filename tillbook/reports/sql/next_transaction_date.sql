SELECT account_id, transaction_id, transaction_date,
       lead(transaction_date) OVER booked AS next_transaction_date
FROM fact_transactions
WINDOW booked AS (PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id)
ORDER BY account_id NULLS FIRST, transaction_date NULLS FIRST, transaction_id
