-- Raw data sessions validated into the Silver data-usage layout.
WITH prepared AS (
  SELECT event_type, sid, "timestamp", customer, phone_number, data_used_mb, data_type, network_type, status,
         behavior_profile, session_duration_seconds, session_start, session_end, seasonal_multiplier,
         billing_info.amount AS amount, billing_info.currency AS currency, network_metrics, fraud_indicator,
         risk_score, source_file, landed_at,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS event_date,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS event_hour
  FROM data_sessions
), judged AS (
  SELECT *, nullif(concat_ws('',
      CASE WHEN event_type IS NULL THEN 'event_type come with null value, ' END,
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN customer IS NULL THEN 'customer come with null value, ' END,
      CASE WHEN phone_number IS NULL THEN 'phone_number come with null value, ' END,
      CASE WHEN data_used_mb IS NULL THEN 'data_used_mb come with null value, ' END,
      CASE WHEN status IS NULL THEN 'status come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN amount IS NULL THEN 'amount come with null value, ' END,
      CASE WHEN currency IS NULL THEN 'currency come with null value, ' END,
      CASE WHEN data_used_mb IS NULL THEN 'data_used_mb must be numeric, ' END,
      CASE WHEN amount IS NULL THEN 'amount must be numeric, ' END,
      CASE WHEN data_used_mb <= 0 THEN 'data_used_mb must be positive, ' END,
      CASE WHEN data_used_mb < 0 OR data_used_mb > 100000
           THEN 'data_used_mb must be between 0 and 100000, ' END), '') AS rejection_reason
  FROM prepared
)
SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM judged
