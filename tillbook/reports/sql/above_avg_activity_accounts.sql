WITH busy AS (
    SELECT account_id, count(*) AS txn_count
    FROM fact_transactions
    GROUP BY account_id
    QUALIFY txn_count * count(*) OVER () > sum(txn_count) OVER ()
)
SELECT * FROM busy SEMI JOIN dim_accounts USING (account_id)
