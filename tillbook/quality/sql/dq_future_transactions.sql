-- uses: clean_transactions
SELECT * FROM clean_transactions WHERE transaction_date > DATE '2026-04-01'
