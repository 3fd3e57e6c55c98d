-- Each call and data session with its service category and risk band.
SELECT 'call' AS domain, sid, source_file, lower('voice_' || coalesce(call_type, 'unknown')) AS service_category,
       risk_score, CASE WHEN risk_score IS NULL OR risk_score <= 0 THEN 'low' WHEN risk_score <= 30 THEN 'medium'
                        WHEN risk_score <= 70 THEN 'high' ELSE 'critical' END AS risk_band, fraud_indicator
FROM call_records
UNION ALL
SELECT 'data', sid, source_file, lower('data_' || coalesce(data_type, 'unknown')), risk_score,
       CASE WHEN risk_score IS NULL OR risk_score <= 0 THEN 'low' WHEN risk_score <= 30 THEN 'medium'
            WHEN risk_score <= 70 THEN 'high' ELSE 'critical' END, fraud_indicator
FROM data_sessions
