SELECT DISTINCT event_id, transaction_id, account_id, amount, posted_at
FROM transaction_feed later
WHERE EXISTS (
    FROM transaction_feed earlier
    WHERE earlier.account_id = later.account_id AND earlier.amount = later.amount
      AND lower(trim(earlier.direction, ' ')) = lower(trim(later.direction, ' '))
      AND earlier.transaction_id <> later.transaction_id
      AND (earlier.posted_at, earlier.event_id) < (later.posted_at, later.event_id)
      AND earlier.posted_at >= later.posted_at - INTERVAL 600 SECOND
)
