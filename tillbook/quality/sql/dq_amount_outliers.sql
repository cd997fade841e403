-- uses: clean_transactions
SELECT transaction_id, account_id, lower(transaction_type) AS transaction_type, amount_abs,
       quantile_disc(amount_abs, 0.5) OVER kind AS median_amount, is_fraud_flag
FROM clean_transactions
WHERE account_id IS NOT NULL AND amount IS NOT NULL
WINDOW kind AS (PARTITION BY account_id, lower(transaction_type))
QUALIFY count(*) OVER kind >= 5 AND amount_abs > 10 * median_amount
