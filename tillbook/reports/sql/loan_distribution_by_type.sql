-- uses: clean_loans
SELECT lower(loan_type) AS loan_type, count(*) AS loans_count,
       count(DISTINCT customer_id) AS borrowers_count,
       coalesce(sum(loan_amount), 0) AS total_loan_amount,
       total_loan_amount::DOUBLE / nullif(sum(total_loan_amount) OVER (), 0)::DOUBLE
           AS amount_share,
       min(interest_rate) AS min_interest_rate, max(interest_rate) AS max_interest_rate,
       ((sum(interest_rate) * 1000000)::BIGINT // nullif(count(interest_rate), 0))
           * 0.000001::DECIMAL(19,6) AS avg_interest_rate
FROM clean_loans
GROUP BY 1
