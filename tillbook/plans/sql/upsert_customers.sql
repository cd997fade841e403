-- uses: delivery_defects
WITH incoming AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE line_no
           REPLACE (try_cast(birth_date AS DATE) AS birth_date,
                    try_cast(join_date AS DATE) AS join_date)
    FROM raw_customers
    WHERE line_no IN (
        SELECT line_no FROM delivery_defects WHERE table_name = 'dim_customers' AND defect IS NULL
    )
    ORDER BY customer_id, line_no DESC
), changed AS (
    FROM incoming EXCEPT FROM dim_customers
)
SELECT *, 'unchanged' AS change_kind FROM dim_customers ANTI JOIN changed USING (customer_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN dim_customers USING (customer_id)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN dim_customers USING (customer_id)
