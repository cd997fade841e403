-- uses: transaction_flows
SELECT transaction_month, sum(inflow) AS inflows, sum(outflow) AS outflows
FROM transaction_flows
GROUP BY ALL
