-- uses: split_support
-- Support results per department and city, by the latest master record of each agent on that day.
WITH r AS (
  SELECT *, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM split_support WHERE support_kind = 'resolution' AND NOT is_rejected)
), p AS (
  SELECT r.*, (SELECT max_by({'department': a.department, 'city': a.city}, (a.snapshot_date, a.record_sk)) FROM agent_snapshots a
               WHERE a.agent_id = r.agent_id AND a.snapshot_date <= r.day) AS m FROM r
)
SELECT day, m.department AS department, m.city AS city, count(*) AS resolutions, count(DISTINCT agent_id) AS agents,
       avg(wait_time_seconds) AS avg_wait_seconds, avg(resolution_time_seconds) AS avg_resolution_seconds, avg(satisfaction_score) AS satisfaction_avg,
       count(*) FILTER (WHERE first_call_resolution) / count(*) AS fcr_rate, count(*) FILTER (WHERE escalated) / count(*) AS escalation_rate
FROM p GROUP BY ALL
