-- uses: daily_revenue
-- Monthly revenue, payments and roaming charges.
SELECT date_trunc('month', "date")::DATE AS month,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(total_payment_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_payment_amount,
       CAST(sum(CAST(total_roaming_charges AS DECIMAL(18,2))) AS DOUBLE) AS total_roaming_charges
FROM daily_revenue GROUP BY 1
