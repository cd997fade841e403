SELECT transaction_id, account_id, transaction_date, amount,
       min(transaction_id) OVER alike AS original_id, count(*) OVER alike AS group_size
FROM fact_transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_id, transaction_date, amount, lower(trim(transaction_type, ' ')),
                 lower(trim(direction, ' ')), lower(trim(merchant_category, ' ')),
                 lower(trim(channel, ' ')), lower(trim(city, ' '))
)
QUALIFY transaction_id > original_id
