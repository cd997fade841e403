-- uses: transaction_flows
WITH per_customer AS (
    SELECT count(*) FILTER (transaction_date BETWEEN '2025-01-02' AND '2026-01-01') AS earlier,
           count(*) FILTER (transaction_date BETWEEN '2026-01-02' AND '2026-04-01') AS later
    FROM transaction_flows JOIN dim_customers USING (customer_id)
    GROUP BY customer_id
)
SELECT earlier AS transactions_count, count(*) AS customers_count,
       count(*) FILTER (later = 0) AS idle_count,
       round(100000 * idle_count // customers_count * 0.001, 2)::DECIMAL(10,2) AS idle_rate_pct
FROM per_customer
WHERE earlier > 0
GROUP BY earlier
