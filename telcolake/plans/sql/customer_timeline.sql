-- uses: silver_calls silver_sms silver_data_usage silver_payments silver_recharges silver_roaming split_support
-- Every valid event of each canonical customer, numbered by time (NULL last), domain, type and sid (NULL last).
WITH raw AS (
  SELECT from_phone_number AS p, "timestamp", 'usage' AS domain, event_type, sid, amount FROM silver_calls WHERE NOT is_rejected
  UNION ALL SELECT from_phone_number, "timestamp", 'usage', event_type, sid, amount FROM silver_sms WHERE NOT is_rejected
  UNION ALL SELECT phone_number, "timestamp", 'usage', event_type, sid, amount FROM silver_data_usage WHERE NOT is_rejected
  UNION ALL SELECT phone_number, "timestamp", 'finance', event_type, sid, payment_amount FROM silver_payments WHERE NOT is_rejected
  UNION ALL SELECT phone_number, "timestamp", 'finance', event_type, sid, recharge_amount FROM silver_recharges WHERE NOT is_rejected
  UNION ALL SELECT phone_number, "timestamp", 'roaming', event_type, sid, roaming_charges FROM silver_roaming WHERE NOT is_rejected
  UNION ALL SELECT phone_number, "timestamp", 'support', event_type, sid, NULL FROM split_support WHERE NOT is_rejected
), n AS (
  SELECT *, CASE WHEN starts_with(trim(p), '+20') THEN '0' || substring(trim(p), 4) ELSE trim(p) END AS norm FROM raw
), t AS (
  SELECT norm AS customer_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_time, domain, event_type, sid,
         CAST(amount AS DOUBLE) AS amount
  FROM n WHERE regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000'
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY event_time NULLS LAST, domain, event_type,
                                       sid NULLS LAST) AS seq,
       event_time, domain, event_type, sid, amount
FROM t
