SELECT * FROM (
    SELECT 'raw_accounts' AS table_name, line_no, account_id AS key_value,
           customer_id AS missing_parent
    FROM raw_accounts ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_transactions', line_no, transaction_id, account_id
    FROM raw_transactions ANTI JOIN raw_accounts USING (account_id)
    UNION ALL
    SELECT 'raw_loans', line_no, loan_id, customer_id
    FROM raw_loans ANTI JOIN raw_customers USING (customer_id)
)
WHERE missing_parent IS NOT NULL
