SELECT loan_id, customer_id, start_date, loan_amount,
       min(loan_id) OVER alike AS original_id, count(*) OVER alike AS group_size
FROM fact_loans
WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND loan_amount IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, start_date, loan_amount, lower(trim(loan_type, ' ')))
QUALIFY loan_id > original_id
