WITH winners AS (
    SELECT DISTINCT ON (transaction_id) * EXCLUDE (posted_at, received_at)
    FROM transaction_feed
    WHERE transaction_id IS NOT NULL
    ORDER BY transaction_id, posted_at DESC, event_id DESC
)
SELECT * FROM fact_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT * FROM winners
