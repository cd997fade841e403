-- uses: clean_transactions
SELECT account_id, count(*) AS transactions_count, sum(signed_amount) AS balance_change,
       last(transaction_id ORDER BY transaction_date NULLS FIRST, transaction_id)
           AS latest_transaction_id,
       max(transaction_date) AS latest_transaction_date
FROM clean_transactions
GROUP BY ALL
