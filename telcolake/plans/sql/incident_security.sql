-- Customer-days with more than five security events, or any SIM swap or porting request.
WITH e AS (
  SELECT phone_number, "timestamp", sid, security_type AS kind, severity, risk_score
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM security_events)
  UNION ALL
  SELECT phone_number, "timestamp", sid, 'sim_swap_request', NULL, NULL
  FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM crm_events WHERE event_type = 'sim_swap')
), n AS (
  SELECT *, CASE WHEN starts_with(trim(phone_number), '+20') THEN '0' || substring(trim(phone_number), 4) ELSE trim(phone_number) END AS norm, CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM e
), g AS (
  SELECT norm AS customer_id, day, count(*) AS events, coalesce(bool_or(kind = 'sim_swap_request'), false) AS has_sim_swap,
         coalesce(bool_or(kind = 'number_porting_request'), false) AS has_porting_request, max(risk_score) AS max_risk_score,
         coalesce(list_sort(list(DISTINCT sid) FILTER (WHERE sid IS NOT NULL)), []) AS evidence_sids,
         coalesce(bool_or(severity = 'high'), false) AS high
  FROM n WHERE day IS NOT NULL AND regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000' GROUP BY 1, 2
)
SELECT * EXCLUDE high, CASE WHEN has_sim_swap OR has_porting_request OR high THEN 'high' ELSE 'medium' END AS severity
FROM g WHERE events > 5 OR has_sim_swap OR has_porting_request
