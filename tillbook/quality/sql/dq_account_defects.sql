SELECT * FROM (
    SELECT account_id,
           unnest([
               if(c.customer_id IS NULL, 'no_owner', NULL),
               if(open_date < join_date, 'opened_before_joining', NULL),
               if(close_date < open_date, 'closed_before_opening', NULL),
               if(lower(trim(account_status, ' ')) = 'closed' AND close_date IS NULL,
                  'closed_without_date', NULL),
               if(lower(trim(account_status, ' ')) = 'open' AND close_date < DATE '2026-04-01',
                  'open_after_closing', NULL)
           ]) AS defect,
           a.customer_id
    FROM dim_accounts a LEFT JOIN dim_customers c USING (customer_id)
)
WHERE defect IS NOT NULL
