-- uses: silver_calls silver_data_usage
-- Customer-days with rejected calls, or rejected or marked sessions, or any session risk.
WITH c AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS fraud_date,
         from_phone_number AS customer_id, count(*) FILTER (WHERE is_rejected) AS sc
  FROM silver_calls GROUP BY ALL
), s AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS fraud_date, phone_number AS customer_id,
         count(*) FILTER (WHERE is_rejected OR fraud_indicator IS NOT NULL) AS ss,
         avg(risk_score) AS ar, max(risk_score) AS mr
  FROM silver_data_usage GROUP BY ALL
), j AS (
  SELECT coalesce(c.fraud_date, s.fraud_date) AS fraud_date, coalesce(c.customer_id, s.customer_id) AS customer_id,
         CAST(coalesce(sc, 0) AS BIGINT) AS suspicious_calls, CAST(coalesce(ss, 0) AS BIGINT) AS suspicious_sessions,
         coalesce(ar, 0.0) AS avg_risk_score, CAST(coalesce(mr, 0) AS BIGINT) AS max_risk_score
  FROM c FULL OUTER JOIN s ON c.fraud_date IS NOT DISTINCT FROM s.fraud_date
                          AND c.customer_id IS NOT DISTINCT FROM s.customer_id
)
SELECT fraud_date, customer_id, suspicious_calls, suspicious_sessions, avg_risk_score, max_risk_score,
       suspicious_calls + suspicious_sessions AS fraud_events
FROM j WHERE suspicious_calls + suspicious_sessions > 0 OR max_risk_score > 0
