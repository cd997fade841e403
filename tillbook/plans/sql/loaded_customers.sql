-- uses: load_bank_tables
SELECT * EXCLUDE line_no
       REPLACE (try_cast(birth_date AS DATE) AS birth_date,
                try_cast(join_date AS DATE) AS join_date)
FROM raw_customers
SEMI JOIN (FROM load_bank_tables WHERE table_name = 'dim_customers' AND outcome = 'loaded')
    USING (line_no)
