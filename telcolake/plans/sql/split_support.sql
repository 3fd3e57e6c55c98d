-- Support feed with its kind, each kind judged on its own columns.
WITH kinds AS (
  SELECT *, CASE event_type WHEN 'ticket_created' THEN 'ticket' WHEN 'complaint_filed' THEN 'complaint'
                            WHEN 'ticket_resolved' THEN 'resolution' ELSE 'unknown' END AS support_kind
  FROM support_events
), judged AS (
  SELECT *, CASE support_kind
    WHEN 'ticket' THEN nullif(concat_ws('',
      CASE WHEN event_type IS NULL THEN 'event_type come with null value, ' END,
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN customer IS NULL THEN 'customer come with null value, ' END,
      CASE WHEN phone_number IS NULL THEN 'phone_number come with null value, ' END,
      CASE WHEN channel IS NULL THEN 'channel come with null value, ' END,
      CASE WHEN reason IS NULL THEN 'reason come with null value, ' END,
      CASE WHEN priority IS NULL THEN 'priority come with null value, ' END,
      CASE WHEN status IS NULL THEN 'status come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN ticket_id IS NULL THEN 'ticket_id come with null value, ' END), '')
    WHEN 'complaint' THEN nullif(concat_ws('',
      CASE WHEN event_type IS NULL THEN 'event_type come with null value, ' END,
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN customer IS NULL THEN 'customer come with null value, ' END,
      CASE WHEN phone_number IS NULL THEN 'phone_number come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN complaint_category IS NULL THEN 'complaint_category come with null value, ' END,
      CASE WHEN severity IS NULL THEN 'severity come with null value, ' END), '')
    WHEN 'resolution' THEN nullif(concat_ws('',
      CASE WHEN event_type IS NULL THEN 'event_type come with null value, ' END,
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN customer IS NULL THEN 'customer come with null value, ' END,
      CASE WHEN phone_number IS NULL THEN 'phone_number come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN agent_id IS NULL THEN 'agent_id come with null value, ' END,
      CASE WHEN resolution_time_seconds IS NULL THEN 'resolution_time_seconds must be numeric, ' END,
      CASE WHEN wait_time_seconds IS NULL THEN 'wait_time_seconds must be numeric, ' END,
      CASE WHEN satisfaction_score < 1 OR satisfaction_score > 5
           THEN 'satisfaction_score must be between 1 and 5, ' END), '')
    ELSE 'unknown event_type' END AS rejection_reason
  FROM kinds
)
SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM judged
