-- uses: transaction_flows
WITH borrowers AS (
    SELECT customer_id, count(*) AS loans_count,
           coalesce(sum(monthly_installment), 0) AS monthly_installments
    FROM fact_loans
    WHERE customer_id IS NOT NULL AND lower(trim(loan_status, ' ')) IS DISTINCT FROM 'closed'
    GROUP BY ALL
), last_year AS (
    SELECT customer_id, sum(inflow) AS inflows, sum(outflow) AS outflows
    FROM transaction_flows
    WHERE transaction_date BETWEEN '2025-04-01' AND '2026-03-31'
    GROUP BY ALL
)
SELECT borrowers.*, coalesce(inflows, 0) AS year_inflows, coalesce(outflows, 0) AS year_outflows,
       (12 * monthly_installments)::DOUBLE / nullif(inflows, 0)::DOUBLE AS burden_ratio
FROM borrowers LEFT JOIN last_year USING (customer_id)
