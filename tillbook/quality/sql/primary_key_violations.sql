SELECT table_name, key_value, count(*) AS rows_count
FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS key_value FROM raw_customers
    UNION ALL SELECT 'raw_accounts', account_id FROM raw_accounts
    UNION ALL SELECT 'raw_transactions', transaction_id FROM raw_transactions
    UNION ALL SELECT 'raw_loans', loan_id FROM raw_loans
)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
