-- uses: transaction_flows
SELECT transaction_month, lower(channel) AS channel, count(*) AS transactions_count,
       count(DISTINCT customer_id) AS customers_count, coalesce(sum(amount_abs), 0) AS volume,
       volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY transaction_month), 0)::DOUBLE
           AS volume_share,
       count(*) FILTER (is_fraud_flag) AS fraud_count,
       coalesce(sum(amount_abs) FILTER (is_fraud_flag), 0) AS fraud_volume
FROM transaction_flows
GROUP BY 1, 2
