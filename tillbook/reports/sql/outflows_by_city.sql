-- uses: customer_360
SELECT city_clean, sum(total_outflows) AS total_outflows
FROM customer_360
GROUP BY ALL
ORDER BY 2 DESC, 1
