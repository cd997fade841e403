-- uses: transaction_flows
WITH volumes AS (
    SELECT customer_id, coalesce(sum(amount_abs), 0) AS volume
    FROM dim_customers LEFT JOIN transaction_flows USING (customer_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER largest_first AS volume_position,
       sum(volume) OVER largest_first AS cumulative_volume,
       cumulative_volume::DOUBLE / nullif(sum(volume) OVER (), 0)::DOUBLE AS cumulative_share
FROM volumes
WINDOW largest_first AS (ORDER BY volume DESC, customer_id)
