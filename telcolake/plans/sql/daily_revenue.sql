-- uses: silver_payments silver_recharges silver_roaming silver_sms silver_calls
-- Revenue per day by service over valid rows; total = payments + recharges + roaming.
WITH rows AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS d,
         CAST(amount AS DECIMAL(18,2)) AS pay, NULL::DECIMAL(18,2) AS rch, NULL::DECIMAL(18,2) AS rom,
         NULL::DECIMAL(18,2) AS sms, NULL::DECIMAL(18,2) AS call
  FROM silver_payments WHERE NOT is_rejected
  UNION ALL SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL,
         CAST(recharge_amount AS DECIMAL(18,2)), NULL, NULL, NULL FROM silver_recharges WHERE NOT is_rejected
  UNION ALL SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL, NULL,
         CAST(roaming_charges AS DECIMAL(18,2)), NULL, NULL FROM silver_roaming WHERE NOT is_rejected
  UNION ALL SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL, NULL, NULL,
         CAST(amount AS DECIMAL(18,2)), NULL FROM silver_sms WHERE NOT is_rejected
  UNION ALL SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL, NULL, NULL, NULL,
         CAST(amount AS DECIMAL(18,2)) FROM silver_calls WHERE NOT is_rejected
), agg AS (
  SELECT d, coalesce(sum(pay), 0) AS pay, coalesce(sum(rch), 0) AS rch, coalesce(sum(rom), 0) AS rom,
         coalesce(sum(sms), 0) AS sms, coalesce(sum(call), 0) AS call
  FROM rows GROUP BY d
)
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_sk, d AS "date",
       CAST(pay + rch + rom AS DOUBLE) AS total_revenue, CAST(pay AS DOUBLE) AS total_payment_amount,
       CAST(rch AS DOUBLE) AS total_recharge_amount, CAST(rom AS DOUBLE) AS total_roaming_charges,
       CAST(sms AS DOUBLE) AS total_sms_charges, CAST(call AS DOUBLE) AS total_call_charges
FROM agg
