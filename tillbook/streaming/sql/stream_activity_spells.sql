-- uses: transaction_flows
WITH days AS (
    SELECT customer_id, transaction_date AS day, count(*) AS booked,
           day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS pause
    FROM transaction_flows
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
), numbered AS (
    SELECT *, count(*) FILTER (pause > 90) OVER (PARTITION BY customer_id ORDER BY day) AS spell
    FROM days
)
SELECT customer_id, min(day) AS first_date, max(day) AS last_date,
       sum(booked)::BIGINT AS transactions_count, DATE '2026-04-01' - max(day) > 90 AS lapsed
FROM numbered
GROUP BY customer_id, spell
