-- uses: dq_future_join_dates, dq_future_transactions, dq_customers_without_accounts
-- uses: dq_accounts_without_transactions, dq_duplicate_customers
WITH counts (check_name, checked_count, findings_count) AS (
    SELECT 'dq_future_join_dates', (SELECT count(*) FROM dim_customers), count(*)
    FROM dq_future_join_dates
    UNION ALL
    SELECT 'dq_future_transactions', (SELECT count(*) FROM fact_transactions), count(*)
    FROM dq_future_transactions
    UNION ALL
    SELECT 'dq_customers_without_accounts', (SELECT count(*) FROM dim_customers), count(*)
    FROM dq_customers_without_accounts
    UNION ALL
    SELECT 'dq_accounts_without_transactions', (SELECT count(*) FROM dim_accounts), count(*)
    FROM dq_accounts_without_transactions
    UNION ALL
    SELECT 'dq_duplicate_customers', (SELECT count(*) FROM dim_customers), count(*)
    FROM dq_duplicate_customers
)
SELECT *, findings_count = 0 AS passed FROM counts
