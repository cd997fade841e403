WITH RECURSIVE schedule AS (
    SELECT loan_id,
           greatest(date_diff('month', start_date, least(end_date, DATE '2026-04-01')), 0) AS due,
           (interest_rate * 100)::HUGEINT AS rate,
           (monthly_installment * 100)::HUGEINT AS installment,
           0 AS payments, 0::HUGEINT AS charged, (loan_amount * 100)::HUGEINT AS balance
    FROM fact_loans
    WHERE start_date IS NOT NULL
      AND loan_amount >= 0 AND interest_rate >= 0 AND monthly_installment >= 0
    UNION ALL
    SELECT loan_id, due, rate, installment, payments + 1, charged + interest,
           balance + interest - least(installment, balance + interest)
    FROM (SELECT *, (balance * rate + 60000) // 120000 AS interest FROM schedule)
    WHERE payments < due AND balance BETWEEN 1 AND 100000000000000000
), final AS (
    SELECT * FROM schedule
    WHERE (payments = due OR balance = 0) AND balance <= 100000000000000000
)
SELECT loan_id, due::INT AS months_due, payments AS payments_count,
       charged::DECIMAL(35,0) * 0.01 AS total_interest, balance::DECIMAL(35,0) * 0.01 AS outstanding
FROM fact_loans LEFT JOIN final USING (loan_id)
