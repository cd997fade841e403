-- uses: load_bank_tables
SELECT * EXCLUDE line_no
       REPLACE (try_cast(loan_amount AS DECIMAL(14,2)) AS loan_amount,
                try_cast(interest_rate AS DECIMAL(5,2)) AS interest_rate,
                try_cast(start_date AS DATE) AS start_date, try_cast(end_date AS DATE) AS end_date,
                try_cast(monthly_installment AS DECIMAL(12,2)) AS monthly_installment)
FROM raw_loans
SEMI JOIN (FROM load_bank_tables WHERE table_name = 'fact_loans' AND outcome = 'loaded')
    USING (line_no)
