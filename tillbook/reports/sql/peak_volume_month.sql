-- uses: clean_transactions
SELECT transaction_month, count(*) AS transactions_count,
       sum(amount_abs) AS total_transaction_volume
FROM clean_transactions
GROUP BY ALL
ORDER BY total_transaction_volume DESC NULLS LAST, transaction_month NULLS FIRST
LIMIT 1
