-- uses: merge_transaction_feed as fact_transactions, transaction_flows
SELECT transaction_month, count(*) AS transactions_count, coalesce(sum(inflow), 0) AS inflows,
       coalesce(sum(outflow), 0) AS outflows, inflows - outflows AS net_flow
FROM transaction_flows
GROUP BY transaction_month
