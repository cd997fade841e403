-- uses: clean_accounts
SELECT * FROM clean_accounts ANTI JOIN fact_transactions USING (account_id)
