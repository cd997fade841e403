-- uses: dq_future_join_dates, dq_future_transactions, dq_customers_without_accounts
-- uses: dq_accounts_without_transactions, dq_duplicate_customers, customers_by_segment
-- uses: customers_by_city, avg_amount_by_channel, monthly_flows, fraud_rate_by_channel
-- uses: above_avg_outflow_customers, above_avg_activity_accounts, city_loan_totals
-- uses: monthly_net_flow, high_value_customers, latest_transaction_per_account
-- uses: rank_customers_by_inflows, mom_inflow_change, next_transaction_date, running_balance
-- uses: dense_rank_customers_by_outflows, first_transaction_date, churn_watchlist
-- uses: outflows_by_city, avg_loan_by_segment, peak_volume_month, active_customers_without_loans
-- uses: customer_export
SELECT * FROM (VALUES
    (1, 'dq_future_join_dates', (SELECT count(*) FROM dq_future_join_dates)),
    (2, 'dq_future_transactions', (SELECT count(*) FROM dq_future_transactions)),
    (3, 'dq_customers_without_accounts', (SELECT count(*) FROM dq_customers_without_accounts)),
    (4, 'dq_accounts_without_transactions',
        (SELECT count(*) FROM dq_accounts_without_transactions)),
    (5, 'dq_duplicate_customers', (SELECT count(*) FROM dq_duplicate_customers)),
    (6, 'customers_by_segment', (SELECT count(*) FROM customers_by_segment)),
    (7, 'customers_by_city', (SELECT count(*) FROM customers_by_city)),
    (8, 'avg_amount_by_channel', (SELECT count(*) FROM avg_amount_by_channel)),
    (9, 'monthly_flows', (SELECT count(*) FROM monthly_flows)),
    (10, 'fraud_rate_by_channel', (SELECT count(*) FROM fraud_rate_by_channel)),
    (11, 'above_avg_outflow_customers', (SELECT count(*) FROM above_avg_outflow_customers)),
    (12, 'above_avg_activity_accounts', (SELECT count(*) FROM above_avg_activity_accounts)),
    (13, 'city_loan_totals', (SELECT count(*) FROM city_loan_totals)),
    (14, 'monthly_net_flow', (SELECT count(*) FROM monthly_net_flow)),
    (15, 'high_value_customers', (SELECT count(*) FROM high_value_customers)),
    (16, 'latest_transaction_per_account', (SELECT count(*) FROM latest_transaction_per_account)),
    (17, 'rank_customers_by_inflows', (SELECT count(*) FROM rank_customers_by_inflows)),
    (18, 'mom_inflow_change', (SELECT count(*) FROM mom_inflow_change)),
    (19, 'next_transaction_date', (SELECT count(*) FROM next_transaction_date)),
    (20, 'running_balance', (SELECT count(*) FROM running_balance)),
    (21, 'dense_rank_customers_by_outflows',
        (SELECT count(*) FROM dense_rank_customers_by_outflows)),
    (22, 'first_transaction_date', (SELECT count(*) FROM first_transaction_date)),
    (23, 'churn_watchlist', (SELECT count(*) FROM churn_watchlist)),
    (24, 'outflows_by_city', (SELECT count(*) FROM outflows_by_city)),
    (25, 'avg_loan_by_segment', (SELECT count(*) FROM avg_loan_by_segment)),
    (26, 'peak_volume_month', (SELECT count(*) FROM peak_volume_month)),
    (27, 'active_customers_without_loans', (SELECT count(*) FROM active_customers_without_loans)),
    (28, 'customer_export', (SELECT count(*) FROM customer_export))
) AS reports (report_no, report_name, rows_count)
