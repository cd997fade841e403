-- uses: load_bank_tables
SELECT * EXCLUDE line_no
       REPLACE (try_cast(open_date AS DATE) AS open_date,
                try_cast(close_date AS DATE) AS close_date)
FROM raw_accounts
SEMI JOIN (FROM load_bank_tables WHERE table_name = 'dim_accounts' AND outcome = 'loaded')
    USING (line_no)
