SELECT * FROM (
    SELECT transaction_id,
           unnest([
               if(amount < 0, 'negative_amount', NULL),
               if(lower(trim(direction, ' ')) IN ('in', 'out'), NULL, 'unknown_direction'),
               if(a.account_id IS NULL, 'no_account', NULL),
               if(transaction_date < open_date, 'before_opening', NULL),
               if(transaction_date > close_date, 'after_closing', NULL)
           ]) AS defect,
           t.account_id
    FROM fact_transactions t LEFT JOIN dim_accounts a USING (account_id)
)
WHERE defect IS NOT NULL
