-- Support cases and resolutions per channel, reason and day; a resolution takes those of the customer's latest ticket.
WITH n AS (
  SELECT *, CASE WHEN starts_with(trim(phone_number), '+20') THEN '0' || substring(trim(phone_number), 4)
                 ELSE trim(phone_number) END AS norm,
         try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ts
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM support_events)
), v AS (
  SELECT *, CAST(ts AS DATE) AS day, row_number() OVER () AS id FROM n
  WHERE regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000' AND ts IS NOT NULL
), linked AS (
  SELECT r.id, t.channel, t.reason,
         row_number() OVER (PARTITION BY r.id ORDER BY t.ts DESC NULLS LAST, t.ticket_id DESC NULLS LAST,
                            t.channel DESC NULLS LAST, t.reason DESC NULLS LAST) AS place
  FROM v r LEFT JOIN v t ON t.event_type = 'ticket_created' AND t.norm = r.norm AND t.ts <= r.ts
  WHERE r.event_type = 'ticket_resolved'
), rows_ AS (
  SELECT day, channel, reason, 1 AS opened, NULL AS w, NULL AS r, NULL AS s, NULL AS f, NULL AS e FROM v WHERE event_type = 'ticket_created'
  UNION ALL
  SELECT v.day, l.channel, l.reason, 0, wait_time_seconds, resolution_time_seconds, satisfaction_score, first_call_resolution, escalated
  FROM linked l JOIN v USING (id) WHERE l.place = 1
)
SELECT day, channel, reason, sum(opened) AS cases, count(*) - sum(opened) AS resolutions, avg(w) AS avg_wait_seconds,
       avg(r) AS avg_resolution_seconds, avg(s) AS satisfaction_avg,
       count(*) FILTER (WHERE f) / nullif(count(*) - sum(opened), 0) AS fcr_rate,
       count(*) FILTER (WHERE e) / nullif(count(*) - sum(opened), 0) AS escalation_rate
FROM rows_ GROUP BY day, channel, reason
