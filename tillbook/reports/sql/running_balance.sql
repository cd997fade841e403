-- uses: clean_transactions
SELECT account_id, transaction_date, transaction_id, signed_amount,
       sum(signed_amount) OVER booked AS running_balance_change
FROM clean_transactions
WINDOW booked AS (PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id)
ORDER BY account_id NULLS FIRST, transaction_date NULLS FIRST, transaction_id
