-- Share of each feed's rows that arrive more than a day after their payload time.
WITH r AS (
  SELECT 'call_records' AS feed, "timestamp", landed_at FROM call_records
  UNION ALL SELECT 'sms_records' AS feed, "timestamp", landed_at FROM sms_records
  UNION ALL SELECT 'data_sessions' AS feed, "timestamp", landed_at FROM data_sessions
  UNION ALL SELECT 'payment_events' AS feed, "timestamp", landed_at FROM payment_events
  UNION ALL SELECT 'recharge_events' AS feed, "timestamp", landed_at FROM recharge_events
  UNION ALL SELECT 'roaming_events' AS feed, "timestamp", landed_at FROM roaming_events
  UNION ALL SELECT 'crm_events' AS feed, "timestamp", landed_at FROM crm_events
  UNION ALL SELECT 'network_events' AS feed, "timestamp", landed_at FROM network_events
  UNION ALL SELECT 'support_events' AS feed, "timestamp", landed_at FROM support_events
), t AS (SELECT feed, CAST(landed_at AS DATE) AS arrival_day, landed_at, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS sent FROM r),
g AS (
  SELECT feed, arrival_day, count(*) AS row_count, count(sent) AS dated_rows, count(*) FILTER (WHERE landed_at > sent + INTERVAL 24 HOUR) AS late_rows
  FROM t GROUP BY ALL
)
SELECT *, CASE WHEN dated_rows > 0 THEN late_rows / dated_rows END AS late_share FROM g
