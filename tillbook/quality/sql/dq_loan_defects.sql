SELECT * FROM (
    SELECT loan_id,
           unnest([
               if(c.customer_id IS NULL, 'no_borrower', NULL),
               if(loan_amount < 0 OR interest_rate < 0 OR monthly_installment < 0,
                  'negative_terms', NULL),
               if(end_date < start_date, 'ends_before_start', NULL),
               if(1200 * monthly_installment::DECIMAL(20,2)
                      < loan_amount::DECIMAL(20,2) * interest_rate,
                  'installment_below_interest', NULL),
               if(lower(trim(loan_status, ' ')) = 'active' AND end_date < DATE '2026-04-01',
                  'active_after_end', NULL)
           ]) AS defect,
           l.customer_id
    FROM fact_loans l LEFT JOIN dim_customers c USING (customer_id)
)
WHERE defect IS NOT NULL
