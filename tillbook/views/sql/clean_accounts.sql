SELECT account_id, customer_id, trim(account_type, ' ') AS account_type, open_date, close_date,
       upper(currency) AS currency_code, trim(account_status, ' ') AS account_status,
       date_diff('month', open_date, coalesce(close_date, DATE '2026-04-01'))::INT
           AS account_age_months
FROM dim_accounts
