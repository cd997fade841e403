-- uses: monthly_cash_flow_trend
SELECT transaction_month, inflows AS total_inflows, lag(inflows) OVER months AS prev_month_inflows,
       inflows - prev_month_inflows AS mom_change
FROM monthly_cash_flow_trend
WINDOW months AS (ORDER BY transaction_month NULLS FIRST)
ORDER BY transaction_month NULLS FIRST
