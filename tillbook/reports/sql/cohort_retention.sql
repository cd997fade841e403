-- uses: transaction_flows
WITH member_months AS (
    SELECT customer_id, date_trunc('month', join_date)::DATE AS cohort_month,
           unnest(range(cohort_month, DATE '2026-04-01', INTERVAL 1 MONTH))::DATE
               AS transaction_month
    FROM dim_customers
), active AS (
    SELECT DISTINCT customer_id, transaction_month, true AS is_active FROM transaction_flows
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_month)::INT AS tenure_months,
       count(*) AS cohort_size, count(is_active) AS active_count,
       round(100000 * active_count // cohort_size * 0.001, 2)::DECIMAL(10,2) AS retention_pct
FROM member_months LEFT JOIN active USING (customer_id, transaction_month)
GROUP BY 1, 2
