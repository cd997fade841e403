-- uses: customer_360
SELECT city_clean, count(*) AS customers_count, sum(total_loan_amount) AS total_loan_amount
FROM customer_360
GROUP BY ALL
ORDER BY 3 DESC, 2 DESC, 1
