-- uses: churn_risk_history
SELECT month_end, previous_churn_risk, churn_risk, count(*) AS customers_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, previous_churn_risk)
           AS share_of_previous
FROM churn_risk_history
WHERE previous_churn_risk IS NOT NULL
GROUP BY month_end, previous_churn_risk, churn_risk
