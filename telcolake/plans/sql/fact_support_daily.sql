-- Customer-day support fact from de-duplicated rows with a parseable time and canonical customer.
WITH n AS (
  SELECT *, CASE WHEN starts_with(trim(phone_number), '+20') THEN '0' || substring(trim(phone_number), 4)
                 ELSE trim(phone_number) END AS norm,
         CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM support_events)
), v AS (
  SELECT * FROM n WHERE regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000' AND day IS NOT NULL
), hist AS (
  SELECT norm, day, map_from_entries(list(struct_pack(k := channel, v := c) ORDER BY channel)) AS h
  FROM (SELECT norm, day, channel, count(*) AS c FROM v WHERE event_type = 'ticket_created' AND channel IS NOT NULL
        GROUP BY 1, 2, 3) GROUP BY 1, 2
), g AS (
  SELECT norm, day, count(*) FILTER (WHERE event_type = 'ticket_created') AS cases,
         count(*) FILTER (WHERE event_type = 'complaint_filed') AS complaints,
         count(*) FILTER (WHERE event_type = 'ticket_resolved') AS resolutions,
         avg(wait_time_seconds) FILTER (WHERE event_type = 'ticket_resolved') AS avg_wait_seconds,
         avg(resolution_time_seconds) FILTER (WHERE event_type = 'ticket_resolved') AS avg_resolution_seconds,
         avg(satisfaction_score) FILTER (WHERE event_type = 'ticket_resolved') AS satisfaction_avg,
         count(satisfaction_score) FILTER (WHERE event_type = 'ticket_resolved') AS satisfaction_count,
         count(*) FILTER (WHERE event_type = 'ticket_resolved' AND escalated) AS escalations,
         count(*) FILTER (WHERE event_type = 'ticket_resolved' AND first_call_resolution) AS first_call_resolutions
  FROM v GROUP BY 1, 2
)
SELECT g.norm AS customer_id, g.day, cases, complaints, resolutions, avg_wait_seconds, avg_resolution_seconds,
       satisfaction_avg, satisfaction_count, escalations, first_call_resolutions,
       CASE WHEN resolutions > 0 THEN escalations / resolutions END AS escalation_rate,
       CASE WHEN resolutions > 0 THEN first_call_resolutions / resolutions END AS fcr_rate,
       coalesce(h.h, MAP {}) AS channel_histogram
FROM g LEFT JOIN hist h ON h.norm = g.norm AND h.day = g.day
