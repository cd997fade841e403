SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       upper(gender) AS gender, birth_date,
       coalesce(upper(place[1]) || lower(place[2:]), 'Unknown') AS city_clean,
       trim(customer_segment, ' ') AS customer_segment, join_date,
       trim(status, ' ') AS customer_status, years::INT AS age,
       date_diff('month', join_date, DATE '2026-04-01')::INT AS tenure_months,
       CASE WHEN years < 25 THEN '18-24' WHEN years < 35 THEN '25-34' WHEN years < 45 THEN '35-44'
            WHEN years < 55 THEN '45-54' ELSE '55+' END AS age_group
FROM (
    SELECT *, nullif(trim(city, ' '), '') AS place, 2026 - year(birth_date) AS years
    FROM dim_customers
)
