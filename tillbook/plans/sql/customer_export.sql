-- uses: customer_360
SELECT customer_id, first_name, last_name, customer_segment, customer_status, city_clean, age_group,
       tenure_months, transactions_count, total_inflows, total_outflows, avg_transaction_amount,
       loans_count, total_loan_amount, avg_interest_rate, days_since_last_transaction, churn_risk
FROM customer_360
ORDER BY customer_id
