-- uses: transaction_flows
SELECT transaction_month, upper(currency) AS currency_code,
       coalesce(sum(inflow), 0) - coalesce(sum(outflow), 0) AS net_flow,
       coalesce(sum(signed_amount), 0) AS signed_total,
       coalesce(sum(amount) FILTER (coalesce(lower(direction), '') NOT IN ('in', 'out')), 0)
           AS other_direction_gap,
       coalesce(sum(2 * signed_amount) FILTER (lower(direction) IN ('in', 'out') AND amount < 0), 0)
           AS negative_amount_gap
FROM transaction_flows LEFT JOIN dim_accounts USING (account_id)
GROUP BY ALL
