-- uses: fraud_monitoring
-- Fraud mart with tokenised customers and no risk scores.
SELECT fraud_date, sha256('telco-salt-01' || customer_id) AS customer_token, suspicious_calls, suspicious_sessions,
       fraud_events
FROM fraud_monitoring
