-- Account-security events with parsed time, canonical customer and quality flags.
WITH n AS (
  SELECT *, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_ts, CASE WHEN starts_with(trim(phone_number), '+20') THEN '0' || substring(trim(phone_number), 4) ELSE trim(phone_number) END AS norm FROM security_events
), c AS (
  SELECT * EXCLUDE norm, CAST(event_ts AS DATE) AS event_date,
         CASE WHEN regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000' THEN norm END AS customer_id FROM n
), f AS (
  SELECT *, event_ts IS NOT NULL AS dq_is_valid_timestamp, customer_id IS NOT NULL AS dq_is_valid_customer,
         list_filter([CASE WHEN sid IS NULL THEN 'missing_sid' END, CASE WHEN event_ts IS NULL THEN 'invalid_timestamp' END,
                      CASE WHEN customer_id IS NULL THEN 'null_customer' END], lambda x: x IS NOT NULL) AS dq_issue_codes FROM c
)
SELECT *, 1 - len(dq_issue_codes) / 3 AS dq_quality_score, sid IS NULL OR event_ts IS NULL AS is_rejected FROM f
