-- Raw payment events validated into the Silver payments layout.
WITH prepared AS (
  SELECT event_type, sid, "timestamp", customer, phone_number, payment_type, payment_amount, payment_method,
         status, transaction_id, invoice_number, seasonal_multiplier,
         billing_info.amount AS amount, billing_info.currency AS currency, source_file, landed_at,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS event_date,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS event_hour
  FROM payment_events
), judged AS (
  SELECT *, nullif(concat_ws('',
      CASE WHEN event_type IS NULL THEN 'event_type come with null value, ' END,
      CASE WHEN sid IS NULL THEN 'sid come with null value, ' END,
      CASE WHEN customer IS NULL THEN 'customer come with null value, ' END,
      CASE WHEN payment_amount IS NULL THEN 'payment_amount come with null value, ' END,
      CASE WHEN payment_method IS NULL THEN 'payment_method come with null value, ' END,
      CASE WHEN status IS NULL THEN 'status come with null value, ' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp come with null value, ' END,
      CASE WHEN phone_number IS NULL THEN 'phone_number come with null value, ' END,
      CASE WHEN transaction_id IS NULL THEN 'transaction_id come with null value, ' END,
      CASE WHEN amount IS NULL THEN 'amount come with null value, ' END,
      CASE WHEN currency IS NULL THEN 'currency come with null value, ' END,
      CASE WHEN payment_amount IS NULL THEN 'payment_amount must be numeric, ' END,
      CASE WHEN amount IS NULL THEN 'amount must be numeric, ' END,
      CASE WHEN payment_amount <= 0 THEN 'payment_amount must be positive, ' END), '') AS rejection_reason
  FROM prepared
)
SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM judged
