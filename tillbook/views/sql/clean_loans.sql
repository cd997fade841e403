SELECT * REPLACE (trim(loan_type, ' ') AS loan_type, trim(loan_status, ' ') AS loan_status),
       date_diff('month', start_date, coalesce(end_date, DATE '2026-04-01'))::INT AS loan_age_months
FROM fact_loans
