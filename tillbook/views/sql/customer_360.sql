-- uses: clean_customers, transaction_flows
SELECT c.customer_id, first_name, last_name, gender, city_clean, customer_segment, customer_status,
       age, age_group, tenure_months, activity.*, borrowing.*,
       CASE WHEN lower(customer_status) = 'inactive' AND transactions_count <= 3 THEN 'High'
            WHEN days_since_last_transaction > 90 OR total_outflows > total_inflows THEN 'Medium'
            ELSE 'Low' END AS churn_risk
FROM clean_customers c,
LATERAL (
    SELECT count(*) AS transactions_count,
           coalesce(sum(inflow), 0) AS total_inflows, coalesce(sum(outflow), 0) AS total_outflows,
           coalesce((sum(amount_abs) * 1000000)::HUGEINT // nullif(count(amount_abs), 0), 0)::BIGINT
               * 0.000001::DECIMAL(19,6) AS avg_transaction_amount,
           max(transaction_date) AS last_transaction_date,
           (DATE '2026-04-01' - max(transaction_date))::INT AS days_since_last_transaction
    FROM transaction_flows WHERE customer_id = c.customer_id
) activity,
LATERAL (
    SELECT count(*) AS loans_count, coalesce(sum(loan_amount), 0) AS total_loan_amount,
           coalesce((sum(interest_rate) * 1000000)::BIGINT // nullif(count(interest_rate), 0), 0)
               * 0.000001::DECIMAL(19,6) AS avg_interest_rate
    FROM fact_loans WHERE customer_id = c.customer_id
) borrowing
