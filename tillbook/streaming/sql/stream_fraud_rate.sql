SELECT date_trunc('hour', posted_at) AS hour_start, lower(trim(channel, ' ')) AS channel,
       count(*) FILTER (NOT is_late) AS events_count,
       count(*) FILTER (NOT is_late AND is_fraud_flag) AS fraud_count,
       round(100000 * fraud_count // nullif(events_count, 0) * 0.001, 2)::DECIMAL(10,2)
           AS fraud_rate_pct,
       count(*) FILTER (is_late) AS late_count
FROM (
    SELECT DISTINCT *, received_at > posted_at + INTERVAL 24 HOUR AS is_late FROM transaction_feed
)
GROUP BY 1, 2
