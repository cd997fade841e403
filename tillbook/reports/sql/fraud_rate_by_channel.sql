-- uses: clean_transactions
SELECT min(channel) AS channel, count(*) AS transactions_count,
       count(*) FILTER (is_fraud_flag) AS fraud_count,
       round(100000 * fraud_count // transactions_count * 0.001, 2)::DECIMAL(10,2) AS fraud_rate_pct
FROM clean_transactions
GROUP BY lower(channel)
ORDER BY fraud_rate_pct DESC, 1 NULLS FIRST
