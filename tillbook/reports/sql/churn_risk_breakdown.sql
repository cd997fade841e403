-- uses: customer_360
SELECT grouping(customer_segment, age_group, city_clean)::INT AS rolled_up,
       customer_segment, age_group, city_clean, count(*) AS customers_count,
       count(*) FILTER (churn_risk = 'High') AS high_count,
       count(*) FILTER (churn_risk = 'Medium') AS medium_count,
       count(*) FILTER (churn_risk = 'Low') AS low_count,
       coalesce(sum(total_inflows) FILTER (churn_risk <> 'Low'), 0) AS inflows_at_risk
FROM (SELECT * REPLACE (lower(customer_segment) AS customer_segment) FROM customer_360)
GROUP BY CUBE (customer_segment, age_group, city_clean)
HAVING count(*) > 0
