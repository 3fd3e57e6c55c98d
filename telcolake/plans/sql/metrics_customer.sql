-- uses: customer_360
-- Customer metrics per region.
SELECT region, CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(DISTINCT phone_number), 0) AS arpu,
       avg(churn_score) AS churn_rate, sum(total_calls) AS total_calls, sum(total_sms) AS total_sms,
       CAST(sum(CAST(total_data_usage_mb AS DECIMAL(18,2))) AS DOUBLE) AS total_data_usage,
       avg(avg_call_duration) AS avg_call_duration, avg(customer_lifetime_value) AS customer_lifetime_value
FROM customer_360 GROUP BY region
