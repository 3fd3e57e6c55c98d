-- uses: silver_recharges
-- Distinct recharging phones per payload day and payment method over valid recharges.
SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS recharge_date, payment_method,
       count(DISTINCT phone_number) AS unique_customers
FROM silver_recharges WHERE NOT is_rejected
GROUP BY 1, 2
