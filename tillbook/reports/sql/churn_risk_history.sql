-- uses: transaction_flows
WITH month_ends AS (
    SELECT customer_id, status, join_date,
           last_day(unnest(range(DATE '2025-04-01', DATE '2026-04-01', INTERVAL 1 MONTH)))
               AS month_end
    FROM dim_customers
), labelled AS (
    SELECT m.customer_id, month_end, count(transaction_id) AS transactions_count,
           (month_end - max(transaction_date))::INT AS days_since_last_transaction,
           CASE WHEN lower(trim(status, ' ')) = 'inactive' AND transactions_count <= 3 THEN 'High'
                WHEN days_since_last_transaction > 90
                     OR coalesce(sum(outflow), 0) > coalesce(sum(inflow), 0) THEN 'Medium'
                ELSE 'Low' END AS churn_risk
    FROM month_ends m
    LEFT JOIN transaction_flows t ON t.customer_id = m.customer_id AND transaction_date <= month_end
    WHERE join_date IS NULL OR join_date <= month_end
    GROUP BY m.customer_id, month_end, status
)
SELECT *, lag(churn_risk) OVER (PARTITION BY customer_id ORDER BY month_end) AS previous_churn_risk
FROM labelled
