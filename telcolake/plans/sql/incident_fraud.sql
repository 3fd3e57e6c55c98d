-- Fraud-marker clusters per marker and day across calls and sessions.
WITH c AS (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM call_records),
     s AS (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM data_sessions),
rows AS (
  SELECT fraud_indicator, "timestamp", customer, risk_score, sid FROM c
  UNION ALL SELECT fraud_indicator, "timestamp", customer, risk_score, sid FROM s
), g AS (
  SELECT fraud_indicator, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS events,
         count(DISTINCT customer) AS customers, max(risk_score) AS max_risk_score,
         list_sort(list_distinct(list(sid))) AS evidence_sids
  FROM rows WHERE fraud_indicator IN ('BOTNET_ACTIVITY', 'WANGIRI_FRAUD')
   AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN max_risk_score >= 90 THEN 'critical' ELSE 'high' END AS severity FROM g
