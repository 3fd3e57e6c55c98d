-- Customer profile updates routed out of the CRM feed and validated.
WITH prepared AS (
  SELECT event_type, sid, "timestamp", customer, phone_number, updated_fields, seasonal_multiplier,
         source_file, landed_at,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS event_date,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS event_hour
  FROM crm_events WHERE event_type = 'customer_profile_update'
), judged AS (
  SELECT *, nullif(concat_ws('',
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN customer IS NULL THEN 'customer come with null value, ' END,
      CASE WHEN phone_number IS NULL THEN 'phone_number come with null value, ' END,
      CASE WHEN updated_fields IS NULL THEN 'updated_fields come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN seasonal_multiplier IS NULL THEN 'seasonal_multiplier come with null value, ' END,
      CASE WHEN seasonal_multiplier IS NULL THEN 'seasonal_multiplier must be numeric, ' END,
      CASE WHEN seasonal_multiplier <= 0 THEN 'seasonal_multiplier must be positive, ' END,
      CASE WHEN seasonal_multiplier < 0.0 OR seasonal_multiplier > 2.0
           THEN 'seasonal_multiplier must be between 0.0 and 2.0, ' END), '') AS rejection_reason
  FROM prepared
)
SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM judged
