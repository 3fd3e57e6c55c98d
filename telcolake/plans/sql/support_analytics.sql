-- uses: split_support
-- Daily support volume, resolutions, complaints, handling times and rates over valid split rows.
WITH v AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS support_date, *
  FROM split_support WHERE NOT is_rejected
)
SELECT support_date, md5(strftime(support_date, '%Y-%m-%d')) AS date_sk, count(*) AS tickets_created,
       count(*) FILTER (WHERE event_type = 'ticket_resolved') AS tickets_resolved,
       count(*) FILTER (WHERE event_type = 'complaint_filed') AS complaints_received,
       avg(resolution_time_seconds) FILTER (WHERE event_type = 'ticket_resolved') AS avg_resolution_time_seconds,
       avg(wait_time_seconds) FILTER (WHERE event_type = 'ticket_resolved') AS avg_wait_time_seconds,
       avg(satisfaction_score) FILTER (WHERE event_type = 'ticket_resolved') AS avg_satisfaction_score,
       100.0 * count(*) FILTER (WHERE event_type = 'ticket_resolved' AND escalated)
         / nullif(count(*) FILTER (WHERE event_type = 'ticket_resolved'), 0) AS escalation_rate,
       100.0 * count(*) FILTER (WHERE event_type = 'ticket_resolved' AND call_back_requested)
         / nullif(count(*) FILTER (WHERE event_type = 'ticket_resolved'), 0) AS callback_request_rate,
       100.0 * count(*) FILTER (WHERE event_type = 'ticket_resolved' AND first_call_resolution)
         / nullif(count(*) FILTER (WHERE event_type = 'ticket_resolved'), 0) AS first_call_resolution_rate
FROM v GROUP BY support_date
