-- uses: transaction_flows
WITH spending AS (
    SELECT customer_id, lower(merchant_category) AS merchant_category, sum(amount_abs) AS outflows
    FROM transaction_flows
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND lower(direction) = 'out'
    GROUP BY ALL
)
SELECT customer_id,
       row_number() OVER (customer ORDER BY outflows DESC, merchant_category NULLS FIRST)::INT
           AS category_position,
       merchant_category, outflows,
       outflows::DOUBLE / nullif(sum(outflows) OVER customer, 0)::DOUBLE AS outflow_share
FROM spending
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY category_position <= 3
