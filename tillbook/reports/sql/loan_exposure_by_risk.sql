-- uses: customer_360, loan_risk_summary
SELECT loan_risk_band, churn_risk, count(DISTINCT customer_id) AS customers_count,
       sum(banded.loans_count)::BIGINT AS loans_count,
       coalesce(sum(banded.total_loan_amount), 0) AS total_loan_amount
FROM loan_risk_summary banded JOIN customer_360 USING (customer_id)
GROUP BY ALL
