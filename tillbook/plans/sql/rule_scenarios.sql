-- uses: customer_360, loan_risk_summary
WITH scenarios (place, scenario, as_of, few, idle, high, medium, rich, busy) AS (
    VALUES (1, 'standard', DATE '2026-04-01', 3, 90, 10, 7, 5000, 5),
           (2, 'cautious', DATE '2026-04-01', 10, 30, 8.5, 6, 20000, 25),
           (3, 'next_month', DATE '2026-05-01', 3, 90, 10, 7, 5000, 5)
), labelled AS (
    SELECT place, scenario, customer_id, (as_of - last_transaction_date)::INT AS days,
           CASE WHEN lower(customer_status) = 'inactive' AND transactions_count <= few THEN 'High'
                WHEN days > idle OR total_outflows > total_inflows THEN 'Medium'
                ELSE 'Low' END AS risk,
           (SELECT CASE WHEN bool_or(l.avg_interest_rate >= high) THEN 'High'
                        WHEN bool_or(l.avg_interest_rate >= medium) THEN 'Medium'
                        WHEN count(*) > 0 THEN 'Low' END
            FROM loan_risk_summary l WHERE l.customer_id = c.customer_id) AS loan_risk_band,
           total_inflows > rich AS is_high_value,
           loans_count = 0 AND transactions_count >= busy AS is_loan_lead
    FROM customer_360 c, scenarios
), described AS (
    SELECT *, concat_ws('/', risk, loan_risk_band, is_high_value, is_loan_lead) AS outcome
    FROM labelled
)
SELECT scenario, customer_id, days AS days_since_last_transaction, risk AS churn_risk,
       loan_risk_band, is_high_value, is_loan_lead,
       outcome <> first_value(outcome) OVER (PARTITION BY customer_id ORDER BY place) AS changed
FROM described
