-- uses: clean_transactions
WITH used AS (
    SELECT account_id, transaction_month, count(*) AS booked, sum(signed_amount) AS change
    FROM clean_transactions
    WHERE account_id IS NOT NULL AND transaction_date < DATE '2026-04-01'
    GROUP BY ALL
), calendar AS (
    SELECT account_id,
           unnest(range(min(transaction_month), DATE '2026-04-01', INTERVAL 1 MONTH))::DATE
               AS transaction_month
    FROM used
    GROUP BY account_id
)
SELECT account_id, last_day(transaction_month) AS month_end,
       coalesce(booked, 0) AS transactions_count, coalesce(change, 0) AS month_change,
       sum(month_change) OVER (PARTITION BY account_id ORDER BY transaction_month) AS balance_change
FROM calendar LEFT JOIN used USING (account_id, transaction_month)
