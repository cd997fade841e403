-- uses: clean_accounts, clean_transactions
SELECT account_id, customer_id, currency_code, max(transaction_date) AS last_transaction_date,
       (DATE '2026-04-01' - coalesce(max(transaction_date), open_date))::INT AS days_idle,
       coalesce(sum(signed_amount), 0) AS balance_change
FROM clean_accounts LEFT JOIN clean_transactions USING (account_id)
WHERE close_date IS NULL AND lower(account_status) IS DISTINCT FROM 'closed'
GROUP BY account_id, customer_id, currency_code, open_date
HAVING days_idle > 365
