-- uses: clean_customers
SELECT min(customer_segment) AS customer_segment,
       ((sum(loan_amount) * 1000000)::HUGEINT // nullif(count(loan_amount), 0))::BIGINT
           * 0.000001::DECIMAL(19,6) AS avg_loan_amount
FROM clean_customers JOIN fact_loans USING (customer_id)
GROUP BY lower(customer_segment)
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
