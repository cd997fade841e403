-- uses: customer_360 as starting, merge_transaction_feed as fact_transactions, customer_360
WITH a_month_later AS (
    SELECT * EXCLUDE churn_risk
             REPLACE (tenure_months + 1 AS tenure_months,
                      days_since_last_transaction + 30 AS days_since_last_transaction)
    FROM customer_360
), labels AS (
    SELECT customer_id, churn_risk AS previous_churn_risk FROM starting
)
SELECT a_month_later.*,
       CASE WHEN lower(customer_status) = 'inactive' AND transactions_count <= 3 THEN 'High'
            WHEN days_since_last_transaction > 90 OR total_outflows > total_inflows THEN 'Medium'
            ELSE 'Low' END AS churn_risk,
       previous_churn_risk
FROM a_month_later JOIN labels USING (customer_id)
