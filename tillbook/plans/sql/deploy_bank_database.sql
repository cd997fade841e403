-- uses: append_delivery
WITH loaded AS (
    SELECT table_name, line_no FROM append_delivery WHERE outcome = 'loaded'
), customers AS (
    SELECT true AS was_there FROM dim_customers
    UNION ALL SELECT false FROM loaded WHERE table_name = 'dim_customers'
), accounts AS (
    SELECT true AS was_there, account_id, customer_id FROM dim_accounts
    UNION ALL
    SELECT false, account_id, customer_id
    FROM raw_accounts JOIN loaded USING (line_no) WHERE table_name = 'dim_accounts'
), transactions AS (
    SELECT true AS was_there, account_id, transaction_date FROM fact_transactions
    UNION ALL
    SELECT false, account_id, try_cast(transaction_date AS DATE)
    FROM raw_transactions JOIN loaded USING (line_no) WHERE table_name = 'fact_transactions'
), loans AS (
    SELECT true AS was_there, customer_id, loan_type FROM fact_loans
    UNION ALL
    SELECT false, customer_id, loan_type
    FROM raw_loans JOIN loaded USING (line_no) WHERE table_name = 'fact_loans'
), contents AS (
    SELECT 'customer' AS grain, was_there FROM customers
    UNION ALL SELECT 'account', was_there FROM accounts
    UNION ALL SELECT 'transaction', was_there FROM transactions
    UNION ALL SELECT 'loan', was_there FROM loans
    UNION ALL
    SELECT 'customer month', bool_or(t.was_there AND a.was_there)
    FROM transactions t JOIN accounts a USING (account_id)
    GROUP BY customer_id, date_trunc('month', transaction_date)
    UNION ALL
    SELECT 'loan type', bool_or(was_there) FROM loans
    GROUP BY customer_id, lower(trim(loan_type, ' '))
), objects (object_name, object_type, columns_count, grain) AS (
    VALUES ('dim_customers', 'table', 9, 'customer'), ('dim_accounts', 'table', 7, 'account'),
           ('fact_transactions', 'table', 10, 'transaction'), ('fact_loans', 'table', 9, 'loan'),
           ('vw_clean_customers', 'view', 12, 'customer'),
           ('vw_clean_accounts', 'view', 8, 'account'),
           ('vw_clean_transactions', 'view', 15, 'transaction'),
           ('vw_clean_loans', 'view', 10, 'loan'), ('vw_customer_360', 'view', 20, 'customer'),
           ('vw_monthly_customer_transactions', 'view', 5, 'customer month'),
           ('vw_loan_risk_summary', 'view', 6, 'loan type')
)
SELECT object_name, object_type, columns_count,
       count(*) FILTER (was_there) AS rows_before, count(was_there) AS rows_after
FROM objects LEFT JOIN contents USING (grain)
GROUP BY ALL
