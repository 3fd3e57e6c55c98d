-- uses: silver_calls silver_sms silver_data_usage silver_payments silver_recharges silver_roaming dim_user_scd2
-- Each phone's activity per day across six feeds, with the current user key.
WITH rows AS (
  SELECT from_phone_number AS phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS d,
         1 AS c, call_duration_seconds AS dur, NULL::INT AS s, NULL::DECIMAL(18,2) AS mb, NULL::DECIMAL(18,2) AS pay,
         NULL::DECIMAL(18,2) AS rch, NULL::DECIMAL(18,2) AS rmb, NULL::INT AS r
  FROM silver_calls WHERE NOT is_rejected
  UNION ALL SELECT from_phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL, NULL, 1,
         NULL, NULL, NULL, NULL, NULL FROM silver_sms WHERE NOT is_rejected
  UNION ALL SELECT phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL, NULL, NULL,
         CAST(data_used_mb AS DECIMAL(18,2)), NULL, NULL, NULL, NULL FROM silver_data_usage WHERE NOT is_rejected
  UNION ALL SELECT phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL, NULL, NULL,
         NULL, CAST(amount AS DECIMAL(18,2)), NULL, NULL, NULL FROM silver_payments WHERE NOT is_rejected
  UNION ALL SELECT phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL, NULL, NULL,
         NULL, NULL, CAST(recharge_amount AS DECIMAL(18,2)), NULL, NULL FROM silver_recharges WHERE NOT is_rejected
  UNION ALL SELECT phone_number, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE), NULL, NULL, NULL,
         NULL, NULL, NULL, CAST(data_used_mb AS DECIMAL(18,2)), 1 FROM silver_roaming WHERE NOT is_rejected
), agg AS (
  SELECT phone_number, d, count(c) AS total_calls, CAST(coalesce(sum(dur), 0) AS BIGINT) AS total_call_duration,
         coalesce(avg(dur), 0.0) AS avg_call_duration, CAST(coalesce(sum(mb), 0) AS DOUBLE) AS total_data_usage_mb,
         count(s) AS total_sms, CAST(coalesce(sum(pay), 0) AS DOUBLE) AS total_payment_amount,
         CAST(coalesce(sum(rch), 0) AS DOUBLE) AS total_recharge_amount,
         CAST(coalesce(sum(rmb), 0) AS DOUBLE) AS total_roaming_data_usage_mb, count(r) AS total_roaming_sessions
  FROM rows GROUP BY phone_number, d
)
SELECT u.user_sk AS customer_sk, a.phone_number, a.d AS "date", total_calls, total_call_duration, avg_call_duration,
       total_data_usage_mb, total_sms, total_payment_amount, total_recharge_amount, total_roaming_data_usage_mb,
       total_roaming_sessions
FROM agg a LEFT JOIN (SELECT msisdn, user_sk FROM dim_user_scd2 WHERE is_current) u ON u.msisdn = a.phone_number
