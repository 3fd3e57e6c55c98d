-- uses: silver_calls silver_sms silver_data_usage silver_payments silver_recharges silver_roaming split_support
-- Per customer-day document: share of source records that pass every check.
WITH raw AS (
  SELECT from_phone_number AS p, "timestamp", is_rejected FROM silver_calls
  UNION ALL SELECT from_phone_number, "timestamp", is_rejected FROM silver_sms
  UNION ALL SELECT phone_number, "timestamp", is_rejected FROM silver_data_usage
  UNION ALL SELECT phone_number, "timestamp", is_rejected FROM silver_payments
  UNION ALL SELECT phone_number, "timestamp", is_rejected FROM silver_recharges
  UNION ALL SELECT phone_number, "timestamp", is_rejected FROM silver_roaming
  UNION ALL SELECT phone_number, "timestamp", is_rejected FROM split_support
), n AS (
  SELECT CASE WHEN starts_with(trim(p), '+20') THEN '0' || substring(trim(p), 4) ELSE trim(p) END AS norm,
         CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, is_rejected FROM raw
), g AS (
  SELECT norm AS customer_id, day, count(*) AS source_records, count(*) FILTER (WHERE NOT is_rejected) AS passing_records
  FROM n WHERE regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000' AND day IS NOT NULL GROUP BY 1, 2
)
SELECT 'cust_daily_' || customer_id || '_' || strftime(day, '%Y-%m-%d') AS doc_id, customer_id, day, source_records,
       passing_records, passing_records / source_records AS quality_score,
       CASE WHEN passing_records / source_records >= 0.8 THEN 'index'
            WHEN passing_records / source_records >= 0.5 THEN 'down_rank' ELSE 'hold' END AS decision
FROM g
