-- uses: clean_loans
SELECT customer_id, min(loan_type) AS loan_type, count(*) AS loans_count,
       sum(loan_amount) AS total_loan_amount,
       ((sum(interest_rate) * 1000000)::BIGINT // nullif(count(interest_rate), 0))
           * 0.000001::DECIMAL(19,6) AS avg_interest_rate,
       CASE WHEN avg_interest_rate >= 10 THEN 'High' WHEN avg_interest_rate >= 7 THEN 'Medium'
            ELSE 'Low' END AS loan_risk_band
FROM clean_loans
GROUP BY customer_id, lower(loan_type)
