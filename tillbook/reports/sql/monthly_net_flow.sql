-- uses: monthly_cash_flow_trend
SELECT *, inflows - outflows AS net_flow
FROM monthly_cash_flow_trend
ORDER BY transaction_month NULLS FIRST
