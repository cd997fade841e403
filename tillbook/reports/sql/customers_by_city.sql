-- uses: clean_customers
SELECT city_clean, count(*) AS customers_count
FROM clean_customers
GROUP BY ALL
ORDER BY 2 DESC, 1
