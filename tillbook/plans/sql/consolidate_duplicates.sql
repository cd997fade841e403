-- uses: duplicate_customer_clusters, dq_repeated_transactions, customer_360 as earlier
-- uses: consolidated_accounts as dim_accounts, consolidated_loans as fact_loans
-- uses: consolidated_transactions as fact_transactions, customer_360
SELECT customer_id, cluster_size AS records_count,
       (SELECT count(*) FROM dq_repeated_transactions JOIN dim_accounts a USING (account_id)
        WHERE a.customer_id = c.customer_id) AS removed_count,
       c.transactions_count, c.total_inflows, c.total_outflows, c.last_transaction_date,
       c.loans_count, c.total_loan_amount, c.churn_risk, earlier.churn_risk AS previous_churn_risk
FROM customer_360 c
JOIN duplicate_customer_clusters USING (customer_id)
JOIN earlier USING (customer_id)
WHERE customer_id = master_customer_id
