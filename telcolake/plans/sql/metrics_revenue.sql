-- uses: daily_revenue
-- Revenue metrics by service per calendar month.
SELECT date_trunc('month', "date")::DATE AS month,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(total_call_charges AS DECIMAL(18,2))) AS DOUBLE) AS call_revenue,
       CAST(sum(CAST(total_sms_charges AS DECIMAL(18,2))) AS DOUBLE) AS sms_revenue,
       CAST(sum(CAST(total_roaming_charges AS DECIMAL(18,2))) AS DOUBLE) AS roaming_revenue,
       CAST(sum(CAST(total_recharge_amount AS DECIMAL(18,2))) AS DOUBLE) AS recharge_revenue
FROM daily_revenue GROUP BY 1
