-- uses: clean_transactions
SELECT min(channel) AS channel,
       ((sum(amount_abs) * 1000000)::HUGEINT // nullif(count(amount_abs), 0))::BIGINT
           * 0.000001::DECIMAL(19,6) AS avg_transaction_amount
FROM clean_transactions
GROUP BY lower(channel)
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
