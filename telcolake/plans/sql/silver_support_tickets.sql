-- The whole support feed validated by the ticket rules.
WITH prepared AS (
  SELECT event_type, sid, "timestamp", customer, phone_number, channel, reason, priority, status, ticket_id,
         complaint_category, severity, description, agent_id, resolution_time_seconds, wait_time_seconds,
         satisfaction_score, first_call_resolution, escalated, call_back_requested, source_file, landed_at,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS event_date,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS event_hour
  FROM support_events
), judged AS (
  SELECT *, nullif(concat_ws('',
      CASE WHEN event_type IS NULL THEN 'event_type come with null value, ' END,
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN customer IS NULL THEN 'customer come with null value, ' END,
      CASE WHEN phone_number IS NULL THEN 'phone_number come with null value, ' END,
      CASE WHEN channel IS NULL THEN 'channel come with null value, ' END,
      CASE WHEN reason IS NULL THEN 'reason come with null value, ' END,
      CASE WHEN priority IS NULL THEN 'priority come with null value, ' END,
      CASE WHEN status IS NULL THEN 'status come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN ticket_id IS NULL THEN 'ticket_id come with null value, ' END), '') AS rejection_reason
  FROM prepared
)
SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM judged
