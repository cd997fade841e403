-- uses: customer_360
SELECT * FROM customer_360 WHERE churn_risk = 'High'
