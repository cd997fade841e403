SELECT account_id, transaction_id, transaction_date, abs(amount) AS amount_abs,
       first(transaction_date) OVER booked AS first_transaction_date
FROM fact_transactions
WINDOW booked AS (PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id)
ORDER BY account_id NULLS FIRST, transaction_date NULLS FIRST, transaction_id
