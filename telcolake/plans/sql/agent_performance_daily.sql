-- uses: split_support
-- Resolutions, times and satisfaction per support agent and day.
WITH r AS (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM split_support WHERE support_kind = 'resolution' AND NOT is_rejected)
SELECT agent_id, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS resolutions, avg(wait_time_seconds) AS avg_wait_seconds,
       avg(resolution_time_seconds) AS avg_resolution_seconds, avg(satisfaction_score) AS satisfaction_avg,
       count(satisfaction_score) AS satisfaction_count
FROM r GROUP BY ALL
