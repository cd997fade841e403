WITH pairs AS (
    SELECT 'dim_customers' AS table_name, line_no, customer_id AS key_value,
           to_json(d) AS delivered, to_json(s) AS kept
    FROM raw_customers d JOIN dim_customers s USING (customer_id)
    UNION ALL
    SELECT 'dim_accounts', line_no, account_id, to_json(d), to_json(s)
    FROM raw_accounts d JOIN dim_accounts s USING (account_id)
    UNION ALL
    SELECT 'fact_transactions', line_no, transaction_id, to_json(d), to_json(s)
    FROM raw_transactions d JOIN (
        SELECT * REPLACE (amount::TEXT AS amount, is_fraud_flag::INT AS is_fraud_flag)
        FROM fact_transactions
    ) s USING (transaction_id)
    UNION ALL
    SELECT 'fact_loans', line_no, loan_id, to_json(d), to_json(s)
    FROM raw_loans d JOIN (
        SELECT * REPLACE (loan_amount::TEXT AS loan_amount, interest_rate::TEXT AS interest_rate,
                          monthly_installment::TEXT AS monthly_installment)
        FROM fact_loans
    ) s USING (loan_id)
), cells AS (
    SELECT table_name, line_no, column_name, key_value,
           delivered ->> column_name AS delivered_value, kept ->> column_name AS stored_value,
           CASE column_name WHEN 'loan_amount' THEN 12 WHEN 'interest_rate' THEN 3
                WHEN 'amount' THEN 10 WHEN 'monthly_installment' THEN 10 END AS digits
    FROM (SELECT *, unnest(json_keys(kept)) AS column_name FROM pairs)
), converted AS (
    SELECT *, try_cast(delivered_value AS DECIMAL(18,2)) AS number,
           CASE WHEN suffix(column_name, '_date')
                THEN if(regexp_full_match(delivered_value, '\d{4}-\d\d-\d\d')
                        AND delivered_value >= '0001', try_cast(delivered_value AS DATE)::TEXT, NULL)
                WHEN digits IS NOT NULL
                THEN if(regexp_full_match(delivered_value, '-?\d+([.]\d+)?')
                        AND abs(number) < 10 ** digits, number::TEXT, NULL)
                WHEN column_name = 'is_fraud_flag' AND delivered_value NOT IN ('0', '1') THEN NULL
                ELSE delivered_value END AS new_value
    FROM cells
)
SELECT table_name, line_no, column_name, key_value,
       CASE WHEN delivered_value IS NOT NULL AND new_value IS NULL THEN 'bad_value'
            WHEN new_value IS NOT DISTINCT FROM stored_value THEN NULL
            WHEN stored_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'cleared'
            WHEN lower(trim(new_value, ' ')) = lower(trim(stored_value, ' ')) THEN 'spelling'
            ELSE 'changed' END AS difference,
       delivered_value, stored_value
FROM converted
WHERE difference IS NOT NULL
