-- uses: load_bank_tables, conform_transactions
SELECT * EXCLUDE (line_no, bad_columns)
FROM conform_transactions
SEMI JOIN (FROM load_bank_tables WHERE table_name = 'fact_transactions' AND outcome = 'loaded')
    USING (line_no)
