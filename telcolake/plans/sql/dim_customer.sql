-- uses: dim_user_scd2
-- Documented customer dimension as of 2026-03-31.
WITH cur AS (
  SELECT *, CASE WHEN starts_with(trim(msisdn), '+20') THEN '0' || substring(trim(msisdn), 4) ELSE trim(msisdn) END AS norm
  FROM dim_user_scd2 WHERE is_current
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY norm ORDER BY version_sk DESC) AS rn FROM cur
                 WHERE regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000') WHERE rn = 1
), risk_rows AS (
  SELECT "from".phone_number AS p, risk_score FROM call_records
  UNION ALL SELECT phone_number, risk_score FROM data_sessions
), risk AS (
  SELECT CASE WHEN starts_with(trim(p), '+20') THEN '0' || substring(trim(p), 4) ELSE trim(p) END AS norm,
         max(risk_score) AS max_risk_score
  FROM risk_rows GROUP BY 1
)
SELECT o.norm AS customer_id, substring(o.norm, 1, 3) || '*****' || substring(o.norm, length(o.norm) - 2, 3) AS masked_phone,
       customer_type, city, status,
       CAST(DATE '2026-03-31' - coalesce(try_strptime(activation_date, '%Y-%m-%d'),
                                         try_strptime(activation_date, '%d/%m/%Y'))::DATE AS INT) AS tenure_days,
       r.max_risk_score,
       CASE WHEN r.max_risk_score IS NULL OR r.max_risk_score <= 0 THEN 'low' WHEN r.max_risk_score <= 30 THEN 'medium'
            WHEN r.max_risk_score <= 70 THEN 'high' ELSE 'critical' END AS risk_band,
       coalesce(status = 'Active', false) AS is_active, effective_from, effective_to
FROM one o LEFT JOIN risk r ON r.norm = o.norm
