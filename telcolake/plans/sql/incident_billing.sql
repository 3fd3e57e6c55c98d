-- Method-days whose failure rate (trimmed, case-insensitive status) exceeds 30%.
WITH p AS (
  SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM payment_events
), r AS (
  SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM recharge_events
), rows AS (
  SELECT 'payment' AS domain, payment_method, status, "timestamp" FROM p
  UNION ALL SELECT 'recharge', payment_method, status, "timestamp" FROM r
), g AS (
  SELECT domain, payment_method, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         count(*) AS attempts, count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failures
  FROM rows WHERE try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY ALL
)
SELECT *, failures / attempts AS failure_rate FROM g WHERE failures / attempts > 0.30
