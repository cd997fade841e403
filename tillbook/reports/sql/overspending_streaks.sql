-- uses: monthly_customer_transactions
WITH overspent AS (
    SELECT customer_id, transaction_month,
           coalesce(monthly_outflows, 0) - coalesce(monthly_inflows, 0) AS gap,
           lag(transaction_month) OVER (PARTITION BY customer_id ORDER BY transaction_month)
               IS DISTINCT FROM transaction_month - INTERVAL 1 MONTH AS begins
    FROM monthly_customer_transactions
    WHERE customer_id IS NOT NULL AND transaction_month IS NOT NULL AND gap > 0
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id ORDER BY transaction_month) AS streak
    FROM overspent
)
SELECT customer_id, min(transaction_month) AS first_month, max(transaction_month) AS last_month,
       count(*)::INT AS months_count, sum(gap) AS shortfall
FROM numbered
GROUP BY customer_id, streak
HAVING count(*) >= 3
