-- uses: clean_customers
SELECT min(first_name) AS first_name, min(last_name) AS last_name, birth_date,
       count(*) AS duplicate_count
FROM clean_customers
GROUP BY lower(first_name), lower(last_name), birth_date
HAVING duplicate_count > 1
