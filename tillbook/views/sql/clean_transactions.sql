SELECT transaction_id, account_id, transaction_date,
       date_trunc('month', transaction_date)::DATE AS transaction_month,
       year(transaction_date)::INT AS transaction_year,
       month(transaction_date)::INT AS transaction_month_number,
       trim(transaction_type, ' ') AS transaction_type, trim(direction, ' ') AS direction,
       trim(merchant_category, ' ') AS merchant_category, trim(channel, ' ') AS channel,
       coalesce(upper(place[1]) || lower(place[2:]), 'Unknown') AS city_clean,
       is_fraud_flag, amount, abs(amount) AS amount_abs,
       if(lower(trim(direction, ' ')) = 'out', -amount, amount) AS signed_amount
FROM (SELECT *, nullif(trim(city, ' '), '') AS place FROM fact_transactions)
