-- uses: transaction_flows
SELECT customer_id, transaction_month, count(*) AS transactions_count,
       sum(inflow) AS monthly_inflows, sum(outflow) AS monthly_outflows
FROM transaction_flows
WHERE has_account
GROUP BY ALL
