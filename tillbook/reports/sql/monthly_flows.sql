-- uses: monthly_cash_flow_trend
SELECT transaction_month, inflows AS total_inflows, outflows AS total_outflows
FROM monthly_cash_flow_trend
ORDER BY transaction_month NULLS FIRST
