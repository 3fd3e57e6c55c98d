-- Customer-day risk from de-duplicated call, data-session, payment and CRM rows with a parseable time and a
-- canonical customer.  A customer-day appears when it has a scored call or session, a failed payment or an
-- account-security CRM event (SIM swap, porting, failed login, deactivation).
WITH rows AS (
  SELECT "from".phone_number AS p, "timestamp", 'score' AS k, risk_score AS score, fraud_indicator IS NOT NULL AS fm,
         NULL AS st, NULL::DECIMAL(18,2) AS amt, NULL AS et
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM call_records)
  UNION ALL SELECT phone_number, "timestamp", 'score', risk_score, fraud_indicator IS NOT NULL, NULL, NULL, NULL
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM data_sessions)
  UNION ALL SELECT phone_number, "timestamp", 'pay', NULL, NULL, lower(trim(status)),
         CAST(payment_amount AS DECIMAL(18,2)), NULL
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM payment_events)
  UNION ALL SELECT phone_number, "timestamp", 'crm', NULL, NULL, NULL, NULL, event_type
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM crm_events)
), n AS (
  SELECT *, CASE WHEN starts_with(trim(p), '+20') THEN '0' || substring(trim(p), 4) ELSE trim(p) END AS norm,
         CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         k = 'crm' AND et IN ('sim_swap', 'sim_swap_request', 'number_porting_request', 'failed_login',
                              'customer_deactivation') AS sec
  FROM rows
), g AS (
  SELECT norm AS customer_id, day,
         count(*) FILTER (WHERE k = 'score') AS scored,
         count(*) FILTER (WHERE sec) AS security_events,
         count(*) FILTER (WHERE k = 'score' AND fm) AS fraud_marker_events,
         count(*) FILTER (WHERE k = 'score' AND score >= 71) AS high_risk_events,
         max(score) FILTER (WHERE k = 'score') AS max_risk_score,
         count(*) FILTER (WHERE k = 'pay' AND st = 'failed') AS failed_payments,
         coalesce(sum(amt) FILTER (WHERE k = 'pay' AND st = 'failed'), 0) AS retry,
         coalesce(bool_or(sec AND et IN ('sim_swap', 'sim_swap_request')), false) AS sim_swap_flag,
         coalesce(bool_or(sec AND et = 'number_porting_request'), false) AS porting_flag
  FROM n WHERE regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000' AND day IS NOT NULL
  GROUP BY 1, 2
)
SELECT customer_id, day, security_events, fraud_marker_events, high_risk_events, max_risk_score, failed_payments,
       CAST(retry AS DOUBLE) AS retry_amount, sim_swap_flag, porting_flag,
       CASE WHEN max_risk_score IS NULL OR max_risk_score <= 0 THEN 'low' WHEN max_risk_score <= 30 THEN 'medium'
            WHEN max_risk_score <= 70 THEN 'high' ELSE 'critical' END AS risk_band
FROM g WHERE scored > 0 OR failed_payments > 0 OR security_events > 0
