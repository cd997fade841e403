-- uses: delivery_defects
WITH stored AS (
    SELECT 'dim_customers' AS table_name, customer_id AS key_value FROM dim_customers
    UNION ALL SELECT 'dim_accounts', account_id FROM dim_accounts
    UNION ALL SELECT 'fact_transactions', transaction_id FROM fact_transactions
    UNION ALL SELECT 'fact_loans', loan_id FROM fact_loans
), lines AS (
    FROM delivery_defects UNION ALL BY NAME FROM stored
), customers AS (
    SELECT key_value FROM lines WHERE table_name = 'dim_customers' AND defect IS NULL
), accounts AS (
    SELECT key_value FROM lines
    WHERE table_name = 'dim_accounts' AND defect IS NULL
      AND (parent_key IS NULL OR parent_key IN (FROM customers))
), checked AS (
    SELECT *, CASE WHEN defect IS NOT NULL OR parent_key IS NULL THEN defect
                   WHEN if(table_name = 'fact_transactions', parent_key NOT IN (FROM accounts),
                           parent_key NOT IN (FROM customers)) THEN 'missing_parent' END AS reason
    FROM lines
)
SELECT table_name, line_no, key_value,
       coalesce(reason, if(row_number() OVER alike = 1, 'loaded', 'duplicate_key')) AS outcome
FROM checked
WINDOW alike AS (PARTITION BY table_name, key_value, reason ORDER BY line_no NULLS FIRST)
QUALIFY line_no IS NOT NULL
