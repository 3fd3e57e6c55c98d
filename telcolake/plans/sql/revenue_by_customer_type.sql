-- uses: silver_payments silver_recharges silver_roaming dim_user_scd2
-- Daily revenue per customer type and age group of that day.
WITH r AS (
  SELECT phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, CAST(amount AS DECIMAL(18,2)) AS amount FROM silver_payments WHERE NOT is_rejected
  UNION ALL SELECT phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), CAST(recharge_amount AS DECIMAL(18,2)) FROM silver_recharges WHERE NOT is_rejected
  UNION ALL SELECT phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), CAST(roaming_charges AS DECIMAL(18,2)) FROM silver_roaming WHERE NOT is_rejected
)
SELECT r.day AS "date", u.customer_type, u.age_group, CAST(coalesce(sum(r.amount), 0) AS DOUBLE) AS total_revenue,
       count(DISTINCT r.phone_number) AS customers
FROM r LEFT JOIN dim_user_scd2 u ON u.msisdn = r.phone_number AND r.day >= u.effective_from AND r.day < u.effective_to
GROUP BY ALL
