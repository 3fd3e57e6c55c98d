-- uses: silver_payments silver_recharges silver_roaming silver_sms silver_calls
-- Daily successful and failed payments and distinct active billed phones.
WITH rows AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS d, phone_number AS p, status
  FROM silver_payments WHERE NOT is_rejected
  UNION ALL SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), phone_number, NULL
    FROM silver_recharges WHERE NOT is_rejected
  UNION ALL SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), phone_number, NULL
    FROM silver_roaming WHERE NOT is_rejected
  UNION ALL SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), from_phone_number, NULL
    FROM silver_sms WHERE NOT is_rejected
  UNION ALL SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), from_phone_number, NULL
    FROM silver_calls WHERE NOT is_rejected
)
SELECT d AS "date", count(*) FILTER (WHERE status = 'success') AS successful_payments,
       count(*) FILTER (WHERE status = 'failed') AS failed_payments, count(DISTINCT p) AS active_customers
FROM rows GROUP BY d
