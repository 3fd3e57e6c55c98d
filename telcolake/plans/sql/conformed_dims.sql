-- Customer, geography, channel, status and payment-method lookups: occurrences, first sighting and its batch.
WITH raw AS (
  SELECT 'customer' AS lookup, phone_number AS p, NULL AS k, NULL AS detail, landed_at, source_file FROM crm_events
  UNION ALL SELECT 'customer', phone_number, NULL, NULL, landed_at, source_file FROM payment_events
  UNION ALL SELECT 'customer', phone_number, NULL, NULL, landed_at, source_file FROM recharge_events
  UNION ALL SELECT 'customer', phone_number, NULL, NULL, landed_at, source_file FROM support_events
  UNION ALL SELECT 'geography', NULL,
         array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' '),
         region, landed_at, source_file FROM crm_events
  UNION ALL SELECT 'channel', NULL, lower(trim(channel)), NULL, landed_at, source_file FROM crm_events
  UNION ALL SELECT 'channel', NULL, lower(trim(channel)), NULL, landed_at, source_file FROM support_events
  UNION ALL SELECT 'status', NULL, lower(trim(status)), 'payment', landed_at, source_file FROM payment_events
  UNION ALL SELECT 'status', NULL, lower(trim(status)), 'recharge', landed_at, source_file FROM recharge_events
  UNION ALL SELECT 'payment_method', NULL, trim(payment_method), NULL, landed_at, source_file FROM payment_events
  UNION ALL SELECT 'payment_method', NULL, trim(payment_method), NULL, landed_at, source_file FROM recharge_events
), keyed AS (
  SELECT lookup, detail, landed_at,
         regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/', 1) AS batch,
         CASE WHEN lookup = 'customer' THEN
           CASE WHEN regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000' THEN norm END
           ELSE k END AS "key"
  FROM (SELECT *, CASE WHEN starts_with(trim(p), '+20') THEN '0' || substring(trim(p), 4) ELSE trim(p) END AS norm
        FROM raw)
)
SELECT lookup, "key", arg_min(detail, (landed_at, batch)) AS detail, count(*) AS occurrences,
       min(landed_at) AS first_seen, arg_min(batch, (landed_at, batch)) AS first_batch
FROM keyed WHERE "key" IS NOT NULL AND "key" <> ''
GROUP BY lookup, "key"
