WITH parsed AS (
    SELECT *,
           if(regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') AND transaction_date >= '0001',
              try_cast(transaction_date AS DATE), NULL) AS as_date,
           if(regexp_full_match(amount, '-?\d+([.]\d+)?'),
              try_cast(amount AS DECIMAL(12,2)), NULL) AS as_amount,
           CASE is_fraud_flag WHEN '0' THEN false WHEN '1' THEN true END AS as_flag
    FROM raw_transactions
)
SELECT line_no, transaction_id, account_id, as_date AS transaction_date, transaction_type,
       as_amount AS amount, direction, merchant_category, channel, city, as_flag AS is_fraud_flag,
       concat_ws(',',
           if(parsed.transaction_date IS NOT NULL AND as_date IS NULL, 'transaction_date', NULL),
           if(parsed.amount IS NOT NULL AND as_amount IS NULL, 'amount', NULL),
           if(parsed.is_fraud_flag IS NOT NULL AND as_flag IS NULL, 'is_fraud_flag', NULL)
       ) AS bad_columns
FROM parsed
