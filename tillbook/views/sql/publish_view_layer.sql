-- uses: monthly_customer_transactions, loan_risk_summary
SELECT 'vw_clean_customers' AS view_name, 12 AS columns_count, count(*) AS rows_count
FROM dim_customers
UNION ALL SELECT 'vw_clean_accounts', 8, count(*) FROM dim_accounts
UNION ALL SELECT 'vw_clean_transactions', 15, count(*) FROM fact_transactions
UNION ALL SELECT 'vw_clean_loans', 10, count(*) FROM fact_loans
UNION ALL SELECT 'vw_customer_360', 20, count(*) FROM dim_customers
UNION ALL SELECT 'vw_monthly_customer_transactions', 5, count(*) FROM monthly_customer_transactions
UNION ALL SELECT 'vw_loan_risk_summary', 6, count(*) FROM loan_risk_summary
