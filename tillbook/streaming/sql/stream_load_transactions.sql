-- uses: delivery_defects, conform_transactions
SELECT * EXCLUDE (line_no, bad_columns), line_no
FROM conform_transactions
SEMI JOIN (FROM delivery_defects WHERE table_name = 'fact_transactions' AND defect IS NULL)
    USING (line_no)
ANTI JOIN fact_transactions USING (transaction_id)
WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM dim_accounts)
QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
