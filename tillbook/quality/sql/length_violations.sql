WITH widths (table_name, column_name, declared_width) AS (
    VALUES ('raw_customers', 'first_name', 50), ('raw_customers', 'last_name', 50),
           ('raw_customers', 'gender', 1), ('raw_customers', 'city', 50),
           ('raw_customers', 'customer_segment', 20), ('raw_customers', 'status', 20),
           ('raw_accounts', 'account_type', 20), ('raw_accounts', 'currency', 3),
           ('raw_accounts', 'account_status', 20),
           ('raw_transactions', 'transaction_type', 30), ('raw_transactions', 'direction', 10),
           ('raw_transactions', 'merchant_category', 50), ('raw_transactions', 'channel', 20),
           ('raw_transactions', 'city', 50),
           ('raw_loans', 'loan_type', 20), ('raw_loans', 'loan_status', 20)
), delivered AS (
    SELECT 'raw_customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_accounts' AS table_name, COLUMNS(*)::VARCHAR FROM raw_accounts
    UNION ALL BY NAME SELECT 'raw_loans' AS table_name, COLUMNS(*)::VARCHAR FROM raw_loans
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM raw_transactions
), texts AS (
    UNPIVOT delivered ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE text
)
SELECT widths.*, count(*) FILTER (length(text) > declared_width) AS rows_count
FROM widths LEFT JOIN texts USING (table_name, column_name)
GROUP BY ALL
