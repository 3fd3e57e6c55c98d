-- Raw call records validated into the Silver calls layout (valid and rejected rows).
WITH prepared AS (
  SELECT event_type, sid, "timestamp", customer, phone_number,
         "from".phone_number AS from_phone_number, "from".cell_site AS from_cell_site, "from".imei AS from_imei,
         "to".phone_number AS to_phone_number, "to".cell_site AS to_cell_site, "to".imei AS to_imei,
         call_duration_seconds, status, call_type, behavior_profile, seasonal_multiplier,
         billing_info.amount AS amount, billing_info.currency AS currency,
         qos_metrics.mos_score AS mos_score, qos_metrics.jitter_ms AS jitter_ms,
         qos_metrics.packet_loss_percent AS packet_loss_percent, qos_metrics.codec AS codec,
         fraud_indicator, risk_score,
         substring("from".imei, 1, 8) AS from_tac, substring("to".imei, 1, 8) AS to_tac,
         source_file, landed_at,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS event_date,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS event_hour
  FROM call_records
), judged AS (
  SELECT *, nullif(concat_ws('',
      CASE WHEN event_type IS NULL THEN 'event_type come with null value, ' END,
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN status IS NULL THEN 'status come with null value, ' END,
      CASE WHEN from_phone_number IS NULL THEN 'from_phone_number come with null value, ' END,
      CASE WHEN to_phone_number IS NULL THEN 'to_phone_number come with null value, ' END,
      CASE WHEN call_duration_seconds IS NULL THEN 'call_duration_seconds come with null value, ' END,
      CASE WHEN amount IS NULL THEN 'amount come with null value, ' END,
      CASE WHEN currency IS NULL THEN 'currency come with null value, ' END,
      CASE WHEN call_type IS NULL THEN 'call_type come with null value, ' END,
      CASE WHEN call_duration_seconds IS NULL THEN 'call_duration_seconds must be numeric, ' END,
      CASE WHEN amount IS NULL THEN 'amount must be numeric, ' END,
      CASE WHEN amount <= 0 THEN 'amount must be positive, ' END,
      CASE WHEN call_duration_seconds < 0 OR call_duration_seconds > 3600
           THEN 'call_duration_seconds must be between 0 and 3600, ' END), '') AS rejection_reason
  FROM prepared
)
SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM judged
