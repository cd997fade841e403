-- uses: clean_transactions
SELECT clean_transactions.*, customer_id, dim_accounts.account_id IS NOT NULL AS has_account,
       if(lower(direction) = 'in', amount_abs, 0) AS inflow,
       if(lower(direction) = 'out', amount_abs, 0) AS outflow
FROM clean_transactions LEFT JOIN dim_accounts USING (account_id)
