-- uses: dq_repeated_transactions
SELECT * FROM fact_transactions ANTI JOIN dq_repeated_transactions USING (transaction_id)
