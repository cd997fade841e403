-- uses: customer_360
SELECT customer_id, first_name, last_name, customer_status, transactions_count,
       days_since_last_transaction, total_inflows, total_outflows, churn_risk,
       row_number() OVER (
           ORDER BY list_position(['High', 'Medium', 'Low'], churn_risk),
                    days_since_last_transaction DESC NULLS LAST, customer_id
       ) AS list_position
FROM customer_360
ORDER BY list_position
