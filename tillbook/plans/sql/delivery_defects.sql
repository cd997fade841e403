WITH delivered AS (
    SELECT 'dim_customers' AS table_name, line_no, customer_id AS key_value,
           NULL::BIGINT AS parent_key, [birth_date, join_date] AS dates,
           []::STRUCT(text VARCHAR, digits INT)[] AS numbers, NULL::VARCHAR AS flag,
           length(first_name) > 50 OR length(last_name) > 50 OR length(gender) > 1
               OR length(city) > 50 OR length(customer_segment) > 20 OR length(status) > 20
               AS is_too_long
    FROM raw_customers
    UNION ALL
    SELECT 'dim_accounts', line_no, account_id, customer_id, [open_date, close_date], [], NULL,
           length(account_type) > 20 OR length(currency) > 3 OR length(account_status) > 20
    FROM raw_accounts
    UNION ALL
    SELECT 'fact_transactions', line_no, transaction_id, account_id, [transaction_date],
           [{text: amount, digits: 10}], is_fraud_flag,
           length(transaction_type) > 30 OR length(direction) > 10
               OR length(merchant_category) > 50 OR length(channel) > 20 OR length(city) > 50
    FROM raw_transactions
    UNION ALL
    SELECT 'fact_loans', line_no, loan_id, customer_id, [start_date, end_date],
           [{text: loan_amount, digits: 12}, {text: interest_rate, digits: 3},
            {text: monthly_installment, digits: 10}], NULL,
           length(loan_type) > 20 OR length(loan_status) > 20
    FROM raw_loans
)
SELECT table_name, line_no, key_value, parent_key,
       CASE WHEN key_value IS NULL THEN 'null_key'
            WHEN flag NOT IN ('0', '1')
              OR list_bool_or([
                     NOT regexp_full_match(d, '\d{4}-\d\d-\d\d')
                     OR d < '0001' OR try_cast(d AS DATE) IS NULL
                     FOR d IN dates IF d IS NOT NULL])
              OR list_bool_or([
                     NOT regexp_full_match(n.text, '-?\d+([.]\d+)?')
                     OR coalesce(abs(try_cast(n.text AS DECIMAL(18,2))) >= 10 ** n.digits, true)
                     FOR n IN numbers IF n.text IS NOT NULL]) THEN 'bad_value'
            WHEN is_too_long THEN 'too_long' END AS defect
FROM delivered
