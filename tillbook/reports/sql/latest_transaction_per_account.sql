-- uses: clean_transactions
SELECT DISTINCT ON (account_id) *, 1 AS rn
FROM clean_transactions
ORDER BY account_id NULLS FIRST, transaction_date DESC NULLS LAST, transaction_id DESC
