-- uses: fraud_monitoring
-- Fraud metrics per day.
SELECT fraud_date, sum(fraud_events) AS fraud_events, sum(suspicious_calls) AS suspicious_calls,
       avg(avg_risk_score) AS avg_risk_score
FROM fraud_monitoring GROUP BY fraud_date
